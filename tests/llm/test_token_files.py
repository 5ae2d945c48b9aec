"""Token files: exact round trip against encoding whole texts."""

import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cardlift.llm import piece_codec, token_files
from cardlift.session import shared_dir
from tests.llm.corpus import ODD_TEXTS, documents, text

TOKENIZER = piece_codec.model_path("word_bpe_49k.json")


def test_round_trip(spark, tmp_path):
    texts = [*ODD_TEXTS, "It's 3 o'clock <|endoftext|> ΑΣ é é", *(text(i, 5 + 9 * i) for i in range(40))]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    written = token_files.write_documents(documents(spark, texts), TOKENIZER, f"{tmp_path}/tokens", length=64)
    rows = sorted(token_files.read_documents(written).collect())
    start = 0
    for i, (row, ids) in enumerate(zip(rows, expected, strict=True)):
        assert tuple(row) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    path = written.orderBy("part").first().path
    with pa.memory_map(f"{path}.arrows") as f:
        for batch in pa.ipc.open_stream(f):
            assert batch.schema.field("ids").type.list_size == 64 and len(batch.column(1).flatten()) == 64 * len(batch)


def test_empty_table_and_null_ids(spark):
    folder = f"{shared_dir(spark)}/token-test"
    assert token_files.read_documents(token_files.write_documents(documents(spark, []), TOKENIZER, folder)).count() == 0
    df = spark.createDataFrame([(None, "b"), (7, None), (7, "a"), (2, "c d")], "doc_id long, text string")
    rows = token_files.read_documents(token_files.write_documents(df, TOKENIZER, folder)).collect()
    assert sorted((r.start, r.doc_id, r.n_tokens) for r in rows) == [(0, 2, 3), (3, 7, 1), (4, 7, 2), (6, None, 2)]


def test_new_words_of_letters_are_learned_together():
    with open(TOKENIZER, encoding="utf-8") as f:
        encoder = token_files.WordEncoder(f.read())
    alone = []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            alone.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

        def encode(self, text, **options):
            return tokenizer.encode(text, **options)

    tokenizer, encoder.tokenizer = encoder.tokenizer, Counting()
    words = [*{"".join(pair) for pair in zip("abcdeé" * 500, "xyzwvÉ" * 500)}, "wintergreen", "ÀÉß", "x2", "e\u0301a", "日本", "it's"]
    for word, ids in zip(words, encoder.encode([w.encode() for w in words])):
        assert np.frombuffer(ids, encoder.dtype).tolist() == tokenizer.encode(word, add_special_tokens=False).ids, word
    assert sorted(alone) == sorted(["x2", "e\u0301a", "日本", "it's"])

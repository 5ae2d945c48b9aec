"""The agenda encoder against the sentencepiece library."""

import random

from cardlift.llm import piece_codec
from tests.llm.corpus import ODD_TEXTS, documents, text

MODEL = piece_codec.model_path("piece_bpe_32k.model")


def test_agenda_gives_the_library_ids():
    with open(MODEL, "rb") as f:
        encoder = piece_codec.PieceEncoder(f.read())
    rng = random.Random(1)
    letters = "  \n\t▁abcdeehilnorsttu.,'0123éß漢字\U0001f600́<>/|"
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(3000)]
    texts += ["<s>a</s>", "the internationalization of  three   spaces", " " * 40, "<0x41>"]
    for t in texts:
        assert encoder.encode(t) == encoder.library.encode(t), t
    whole = piece_codec.PieceEncoder(encoder.library.serialized_model_proto())
    whole.split = lambda t: [t]  # without the split into words
    assert all(whole.encode(t) == encoder.encode(t) for t in texts)


def test_documents_round_trip(spark):
    texts = [*ODD_TEXTS, *(text(i) for i in range(30))]
    rows = piece_codec.encode_documents(documents(spark, texts), MODEL).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.agrees and r.ids[-1] == 2 and r.decoded == (texts[r.doc_id] or "")
    assert piece_codec.encode_documents(documents(spark, []), MODEL).count() == 0

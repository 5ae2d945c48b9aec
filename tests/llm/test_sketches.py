"""Bottom-k fingerprints against exact shingle sets."""

import hashlib

import numpy as np
import pytest

from cardlift.llm import sketches
from tests.llm.corpus import ODD_TEXTS, documents, text


def shingles(t: str | None, width: int = 5) -> set:
    w = (t or "").encode().split()
    return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a | b else 1.0


def test_small_texts_are_exact():
    a, b = text(1, 90), " ".join(text(1, 90).split()[30:] + text(2, 20).split())
    x, y = sketches.sketch_texts([a.encode(), b.encode()])
    assert len(x) == len(shingles(a)) == sketches.distinct_shingles(x)
    assert sketches.resemblance(x, y) == pytest.approx(jaccard(shingles(a), shingles(b)))
    assert sketches.containment(x, y) == pytest.approx(len(shingles(a) & shingles(b)) / len(shingles(a)))


def test_large_texts_are_estimated_and_merge():
    w = text(3, 6000).split()
    parts = [" ".join(w[:4000]), " ".join(w[3000:])]
    x, y = sketches.sketch_texts([p.encode() for p in parts], size=1024)
    true = [shingles(p) for p in parts]
    assert sketches.resemblance(x, y, 1024) == pytest.approx(jaccard(*true), abs=0.06)
    assert sketches.containment(x, y, 1024) == pytest.approx(len(true[0] & true[1]) / len(true[0]), abs=0.08)
    assert sketches.distinct_shingles(x, 1024) == pytest.approx(len(true[0]), rel=0.12)
    (whole,) = sketches.sketch_texts([" ".join([parts[0], *w[4000:]]).encode()], size=1024)
    assert np.array_equal(sketches.merge(x, y, 1024), whole)
    assert np.array_equal(sketches.decode(sketches.encode(x)), x)


def test_every_document_meets_the_next(spark):
    texts = [*ODD_TEXTS, *(text(i, 20 + i) for i in range(40)), text(5, 25), None]
    expected = {}
    for i, t in enumerate(texts):
        own, following = t or "", texts[i - 1] or ""
        cut = len(own) // 3
        new = own[: len(own) - cut] + following[:cut]
        expected[i] = (len(own), hashlib.sha256(new.encode()).hexdigest(), jaccard(shingles(own), shingles(new)), jaccard(shingles(own), shingles(following)))
    for buckets in (1, 7):
        rows = sketches.fingerprint_edits(documents(spark, texts), buckets=buckets).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert (r.n_chars, r.edited_sha256) == expected[r.doc_id][:2]
            assert (r.near_edited, r.near_next) == pytest.approx(expected[r.doc_id][2:]), r.doc_id
        prints = {r.doc_id: r.fingerprint for r in rows}
        assert prints[6] == prints[7] and prints[0] == prints[1] == "" and prints[3] != prints[4]


def test_empty_table_and_null_ids(spark):
    assert sketches.fingerprint_edits(documents(spark, [])).count() == 0
    df = spark.createDataFrame([(None, "a b"), (None, None), (4, "c"), (4, "c")], "doc_id long, text string")
    assert sorted(r.n_chars for r in sketches.fingerprint_edits(df).collect()) == [0, 1, 1, 3]

"""Context trees against a direct computation, and held-out accuracy."""

import math
import random
from collections import Counter

import pytest

import corpus_pipeline
from cardlift.llm import language_id
from tests.llm.corpus import ODD_TEXTS

STEMS = {"aa": ["ka", "lo", "mi", "ner"], "bb": ["sch", "ung", "ver", "ß"], "cc": ["eau", "é", "ment", "lo"]}


def sample(lang: str, seed: int, n: int = 30) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(STEMS[lang], k=rng.randint(1, 3))) for _ in range(n))


def brute_length(train: list[str], t: str) -> float:
    """Bits of a plain ASCII text, straight from the definition."""
    def padded(x):
        return "   " + " ".join(x.split())

    follow: dict[str, Counter] = {}
    for x in map(padded, train):
        for i in range(3, len(x)):
            for k in range(4):
                follow.setdefault(x[i - k : i], Counter())[x[i]] += 1
    total, x = 0.0, padded(t)
    for i in range(3, len(x)):
        p = 1.0
        for k in (3, 2, 1, 0):
            seen = follow.get(x[i - k : i])
            if not seen:
                continue
            whole = sum(seen.values()) + len(seen)
            if x[i] in seen:
                p *= seen[x[i]] / whole
                break
            p *= len(seen) / whole
        else:
            p /= 64
        total -= math.log2(p)
    return total


def test_code_lengths(spark):
    train = [(sample("aa", i), "aa") for i in range(5)] + [(None, "aa"), ("zz", None)]
    model = language_id.learn(spark.createDataFrame(train, "text string, lang string"))
    texts = [sample("aa", 9), "", "xq kalo", sample("cc", 1).replace("é", "e"), ""]
    expected = [brute_length([t for t, lang in train if t and lang], t) for t in texts]
    assert model.lengths(texts)[:, 0] == pytest.approx(expected, rel=1e-5)


def test_held_out_accuracy_and_odd_texts(spark):
    rows = [(sample(lang, i), lang) for lang in STEMS for i in range(40)]
    model = language_id.learn(spark.createDataFrame(rows, "text string, lang string").repartition(3))
    new = [(i, sample(lang, 100 + i, 6), lang, "x") for i, lang in enumerate(list(STEMS) * 20)]
    found = language_id.identify(spark.createDataFrame(new, "doc_id long, text string, lang string, score string"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 59 and all(0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD_TEXTS, "123 !?"])], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(odd, model).collect()}
    assert [i for i, (lang, _) in got.items() if lang == "und"] == [0, 1, 2, len(ODD_TEXTS)]
    assert language_id.keep_identified(odd, model).columns == ["doc_id", "text"]
    assert language_id.keep_identified(odd, model).count() == len(ODD_TEXTS) - 3


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    model = language_id.learn(empty)
    assert language_id.identify(empty, model).count() == 0
    assert [r.lang_pred for r in language_id.identify(spark.createDataFrame([("some text",)], "text string"), model).collect()] == ["und"]


def test_documents_without_labels_stay(spark):
    docs = spark.createDataFrame([(0, "some text", None), (1, None, None), (2, "12 !", None), (3, "é", None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_languages(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == {0, 3} and kept.columns == docs.columns


def test_numerals_are_no_letters():
    assert not any(map(language_id.has_letter, ["", "\u00b2 \u00bd", "\u2460 \u2167 12_3"]))
    assert all(map(language_id.has_letter, ["a", "\u00b2\u00e9", "\u0939", "12 \u6587"]))

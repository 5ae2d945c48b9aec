"""Benchmark passages against aligning every document with every item."""

import itertools
import random

import regex

from cardlift.llm import decontamination
from tests.llm.corpus import ODD_TEXTS, documents, text


def brute(texts: list[str | None], items: list[str | None]) -> set:
    def split(t):
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (t or "").lower())

    found = set()
    for d, x in enumerate(map(split, texts)):
        for i, y in enumerate(map(split, items)):
            n = min(13, len(y))
            if n == 0:
                continue
            least = n if n < 8 else 0.8 * n
            for shift in range(-len(y) + n, len(x) - n + 1):
                equal = [0 <= j + shift < len(x) and x[j + shift] == y[j] for j in range(len(y))]
                if any(sum(equal[s : s + n]) >= least for s in range(len(y) - n + 1)):
                    found.add((d, i))
                    break
    return found


def test_equals_brute_force(spark):
    rng = random.Random(2)
    items = [text(900 + i, n) for i, n in enumerate((9, 13, 20, 45, 60, 30))] + [None, "", "short item"]
    texts: list[str | None] = [*ODD_TEXTS]
    for i in range(60):
        words = items[i % 6].split()
        part = words[rng.randint(0, 3) :] if i % 4 == 0 else words
        part = list(part)
        for _ in range(i % 3):
            part[rng.randrange(len(part))] = "changed"
        texts.append(" ".join([text(i, 20), rng.choice([" ", "\n"]).join(part).title() + ".", text(i + 99, 15)]))
    texts += [text(300 + i, 80) for i in range(10)]
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in enumerate(items)], "item_id long, text string, doc_id string")
    rows = decontamination.contaminated(documents(spark, texts), benchmark).collect()
    found, expected = {(r.doc_id, r.item_id) for r in rows}, brute(texts, items)
    assert len(found) == len(rows) and found == expected
    assert len(found) > 45
    kept = decontamination.keep_uncontaminated(documents(spark, texts), benchmark, least_tokens=1)
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in found} and len(kept.columns) == 8


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, text(1, 20))], "item_id long, text string")
    assert decontamination.contaminated(documents(spark, []), items).count() == 0
    assert decontamination.contaminated(documents(spark, [text(1, 20)]), items.limit(0)).count() == 0


def test_masks_leave_out_every_allowed_change():
    for n, changes in {8: 1, 9: 1, 10: 2, 11: 2, 12: 2}.items():
        for changed in itertools.combinations(range(n), changes):
            assert any(not set(changed) & set(mask) for mask in decontamination.masks(n))


def test_short_items_and_scripts_without_spaces(spark):
    items = ["Who wrote Emma?", "水は何度で沸騰しますか", "น้ำเดือดที่กี่องศา", "中国的首都是哪一座城市呢请回答"]
    texts = ["He asked: who wrote Emma", "who wrote it, Emma", *(f"前{t}後" for t in items[1:]), "中国的首都"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(documents(spark, texts), benchmark).collect()}
    assert found == {(0, 0), (2, 1), (3, 2), (4, 3)}


def test_names_are_reported_but_remove_nothing(spark):
    benchmark = spark.createDataFrame([(0, "Paris"), (1, "What is the capital of France?")], "item_id long, text string")
    docs = documents(spark, ["A week in Paris with children", "Quiz: what is the capital of France", "Rome"])
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()} == {(0, 0), (1, 1)}
    assert {r.doc_id for r in decontamination.keep_uncontaminated(docs, benchmark).collect()} == {0, 2}


def test_vowel_signs_tell_words_apart(spark):
    benchmark = spark.createDataFrame([(0, "की कि का")], "item_id long, text string")
    found = decontamination.contaminated(documents(spark, ["यह की कि का है", "यह का की कि है"]), benchmark)
    assert {r.doc_id for r in found.collect()} == {0}


def test_filter_grows_with_the_benchmark(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "FILTER_POWERS", (7, 28))
    items = [text(i, 40) for i in range(30)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(documents(spark, items), benchmark).collect()}
    assert {(i, i) for i in range(30)} <= found and found == brute(items, items)

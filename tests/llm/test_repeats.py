"""Removal of repeated passages against comparing every window."""

import random

from cardlift.llm import repeats
from tests.llm.corpus import ODD_TEXTS, documents, text


def brute(texts: list[str | None], ids: list[int], window: int) -> dict:
    words = [[w for w in (t or "").translate({i: " " for i in range(9, 14)}).split(" ") if w] for t in texts]
    first: dict[tuple, int] = {}
    for i, w in zip(ids, words):
        for j in range(len(w) - window + 1):
            key = tuple(w[j : j + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in zip(ids, words):
        gone = set()
        for j in range(len(w) - window + 1):
            if first[tuple(w[j : j + window])] < i:
                gone.update(range(j, j + window))
        out.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out)


def corpus() -> list[str | None]:
    rng = random.Random(11)
    passages = [text(100 + i, n) for i, n in enumerate((12, 13, 14, 40, 90, 60))]
    texts = [*ODD_TEXTS]
    for i in range(60):
        parts = [text(200 + i, rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            parts += [rng.choice(passages), text(rng.randrange(10**6), rng.randint(0, 9))]
        texts.append(rng.choice([" ", "\n"]).join(parts))
    return [*texts, *texts[12:20], "a b " * 60, "b a " * 50]


def test_equals_brute_force(spark):
    texts = corpus()
    expected = brute(texts, list(range(len(texts))), 13)
    assert sum(e[2] > 0 for e in expected) > 20
    df = documents(spark, texts)
    for options in ({}, {"tree_suffixes": 7}, {"crowded_documents": 3, "tree_suffixes": 50}, {"power": 15}):
        rows = repeats.remove_repeats(df, **options).collect()
        assert sorted(tuple(r) for r in rows) == expected, options


def test_repeated_ids_nulls_and_empty_tables(spark):
    passage = text(7, 20)
    rows = [(5, passage), (5, passage), (5, "before " + passage), (9, passage + " after"), (None, passage), (None, None)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.n_words, r.n_removed, r.kept) for r in found) == sorted(
        [(5, 20, 0, passage), (5, 20, 0, passage), (5, 21, 0, "before " + passage), (9, 21, 20, "after"), (-1, 20, 20, ""), (-1, 0, 0, "")]
    )
    assert repeats.remove_repeats(documents(spark, [])).count() == 0

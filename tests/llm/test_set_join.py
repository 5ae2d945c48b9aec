"""Groups of alike shingle sets against comparing all pairs."""

import random

import numpy as np
import pytest

from cardlift.llm import set_join
from tests.llm.corpus import ODD_TEXTS, documents, text


def brute_groups(texts, width=5, percent=80):
    sets = []
    for t in texts:
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").translate({i: " " for i in range(9, 14)}).split(" ")
        w = [x for x in w if x]
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def edited(rng, t, changes):
    w = t.split()
    for _ in range(changes):
        w[rng.randrange(len(w))] = f"new{rng.random()}"
    return " ".join(w)


@pytest.mark.parametrize("rare", [0, 2, 8])
def test_groups_equal_all_pairs(spark, rare):
    rng = random.Random(rare)
    shared = text(99, 30)
    texts = [*ODD_TEXTS, *(text(i, rng.choice([4, 9, 60, 200])) for i in range(30))]
    texts += [f"{text(i, 12)} {shared} {text(-i, 3)}" for i in range(100, 125)]  # a common passage in unlike documents
    texts += [edited(rng, rng.choice(texts[10:]), rng.randrange(5)) for _ in range(120)]
    texts += [edited(rng, texts[20], 1) for _ in range(25)] + [texts[12].upper()] * 3
    found = set_join.similar_groups(documents(spark, texts), rare=rare).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(texts)


def test_alike_sets_share_a_value():
    rng = np.random.default_rng(7)
    for _ in range(3000):
        n = int(rng.integers(4, 120))
        pool = rng.integers(0, 2**63, 3 * n, dtype=np.uint64)
        levels = dict(zip(pool.tolist(), rng.integers(0, rng.integers(1, 6), len(pool)).tolist()))
        a = np.unique(pool[:n])
        lost = int(rng.integers(0, set_join.allowed_differences(n) + 1))
        b = np.unique(np.concatenate([a[rng.permutation(n)[lost:]], pool[n : n + int(rng.integers(0, n // 4 + 1))]]))
        both = len(np.intersect1d(a, b))
        if 100 * both >= 80 * (len(a) + len(b) - both) and len(a) + len(b) > 2 * both:
            values = [set_join.looked_up(s, np.array([levels[int(h)] for h in s])) for s in (a, b)]
            assert len(np.intersect1d(*values))


def test_empty_table_and_null_ids(spark):
    assert set_join.similar_groups(documents(spark, [])).count() == 0
    df = spark.createDataFrame([(None, "a b c"), (3, "A b c"), (None, "other"), (4, None)], "doc_id long, text string")
    assert sorted(map(str, (tuple(r) for r in set_join.similar_groups(df).collect()))) == ["(3, 1, 3)", "(4, 0, 4)", "(None, 1, 3)", "(None, 1, None)"]


def test_parities_never_exceed_the_difference():
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 2**63, 4000, dtype=np.uint64)
    sets = [np.unique(rng.choice(pool, n)) for n in (0, 1, 50, 900, 3000)]
    found = set_join.parities(sets)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            assert np.bitwise_count((found[i] ^ found[j]).view(np.uint64)).sum() <= len(np.setxor1d(a, b))

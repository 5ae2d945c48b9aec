"""SimHash groups against comparing all pairs."""

import random

import xxhash

from cardlift.llm import components, simhash
from tests.llm.corpus import ODD_TEXTS, documents, text


def brute_simhash(t: str | None) -> int:
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").translate({i: " " for i in range(9, 14)}).split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - 2**64 if value >= 2**63 else value


def brute_groups(values: list[int], max_bits: int = 3) -> list[int]:
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values[:i]):
                if root[i] != root[j] and ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = [*ODD_TEXTS, *(text(i, 80) for i in range(20))]
    for i in range(25):  # near copies and near copies of those
        w = texts[-1 - rng.randrange(10)].split()
        w[rng.randrange(len(w))] = f"new{i}"
        texts.append(" ".join(w))
    texts += [texts[12]] * 5
    hashes = [brute_simhash(t) for t in texts]
    groups = brute_groups(hashes)
    rows = simhash.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.simhash, r.component_id) for r in rows} == {i: (h, g) for i, (h, g) in enumerate(zip(hashes, groups))}
    assert len(set(groups)) < len(set(hashes))  # some groups link different texts
    kept = simhash.keep_first_of_groups(documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(groups)) and len(kept[0]) == 8


def test_chains_and_split_buckets(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(63) for _ in range(60)]
    for _ in range(240):
        v = rng.choice(values)
        for _ in range(rng.randint(1, 4)):
            v ^= 1 << rng.randrange(63)
        values.append(v)
    values = sorted(set(values))
    table = spark.createDataFrame([(v,) for v in values], "simhash long").repartition(4)
    groups = brute_groups(values)
    expected = {v: values[g] for v, g in zip(values, groups) if groups.count(g) > 1}
    for block in (4, 2048):
        links = simhash.near_links(table, block_rows=block)
        found = {r.node: r.component for r in components.connected_components(links).collect()}
        lowest = {}
        for v, c in found.items():
            lowest[c] = min(v, lowest.get(c, v))
        assert {v: lowest[c] for v, c in found.items()} == expected


def test_thresholds_cover_every_pair():
    import numpy as np

    for n in (10, 10**6, 10**10):
        plan = simhash.plan_search(n, np.eye(64))
        assert sum(t + 1 for _, t in plan) == 4
        assert len({b for bits, _ in plan for b in bits}) == sum(len(bits) for bits, _ in plan)


def test_empty_and_null_ids(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0
    df = spark.createDataFrame([(None, "a b c d"), (3, "a b c d"), (None, "other words entirely")], "doc_id long, text string")
    rows = simhash.near_duplicate_groups(df).collect()
    assert sorted(str(r.component_id) for r in rows) == ["3", "3", "None"]
    assert simhash.keep_first_of_groups(df).count() == 3

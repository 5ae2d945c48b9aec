"""Near-duplicate groups by SimHash, found with a generalised pigeonhole search.

Bits that are set together tell less than independent ones. The 64 bits are
therefore dealt into groups of correlated bits, and each group gets its own
distance threshold. If the thresholds t_i satisfy sum(t_i + 1) = max_bits + 1,
two fingerprints within max_bits of each other are within t_i of each other in at
least one group, so looking up every value within t_i of a fingerprint's own bits
misses no pair. Dynamic programming picks the thresholds with the least expected
work; the bit statistics come from all fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb, inf

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlift.llm.components import connected_components
from cardlift.llm.storage import keep

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Rows of one bucket that meet in a task; larger buckets are compared block by block.
BLOCK_ROWS = 2048
# Expected time to compare two fingerprints, relative to shuffling one of them.
PAIR_COST = 0.003


def simhash(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text, as a signed integer.

    A-Z are lower-cased and words are runs without ASCII white space. A bit is set
    if more than half of the shingles' hashes have it; without words it is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def with_simhash(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, simhash) for every row of ``docs``."""

    def fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [simhash(x.as_py(), width) for x in batch.column(1).cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hashes, pa.int64())], names=["doc_id", "simhash"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(fingerprints, "doc_id long, simhash long")


def bit_moments(hashes: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and the mean product of every two bits, counted as +1 and -1."""

    def products(batches):
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            signs = bits.astype(np.float32) * 2 - 1
            total += signs.T @ signs
            n += len(signs)
        rows = np.append(total.ravel(), n)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), pa.array(rows)], names=["cell", "total"])

    sums = hashes.select("simhash").mapInArrow(products, "cell long, total double").groupBy("cell").agg(F.sum("total")).collect()
    cells = np.zeros(BITS * BITS + 1)
    for cell, total in sums:
        cells[cell] = total
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS) / max(1.0, cells[-1])


def group_bits(moments: np.ndarray, groups: int) -> list[list[int]]:
    """Deal the bits into groups of nearly equal size, correlated bits together."""
    strength, free, out = np.abs(moments), set(range(BITS)), []
    for g in range(groups):
        size = (BITS - sum(map(len, out))) // (groups - g)
        rest = sorted(free)
        own = [max(rest, key=lambda b: (strength[b, rest].sum(), -b))]
        while len(own) < size:
            own.append(max((b for b in rest if b not in own), key=lambda b: (strength[b, own].sum(), -b)))
        free -= set(own)
        out.append(sorted(own))
    return out


def expected_matches(bits: list[int], moments: np.ndarray, distance: int) -> float:
    """Estimated chance that two fingerprints are within a distance in a group of bits.

    The group counts as so many independent fair bits as give the distance
    between two fingerprints the spread that the bits' correlation implies.
    """
    block = moments[np.ix_(bits, bits)]
    independent = len(bits) ** 2 / max(float((block**2).sum()), 1e-9)
    return min(1.0, sum(comb(len(bits), k) for k in range(distance + 1)) * 2.0**-independent)


def plan_search(n: int, moments: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[list[int], int]]:
    """Groups of bits with their thresholds: the least expected work over 1 to max_bits + 1 groups."""
    best: tuple[float, list[tuple[list[int], int]]] = (inf, [])
    for count in range(1, max_bits + 2):
        # plans[s]: the cheapest thresholds so far with sum(t + 1) = s
        plans: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for bits in group_bits(moments, count):
            longer = dict(plans)  # a group may go unused
            for spent, (cost, chosen) in plans.items():
                for t in range(max_bits + 1 - spent):
                    probes = sum(comb(len(bits), k) for k in range(t + 1))
                    work = cost + n * probes + PAIR_COST * n * n * expected_matches(bits, moments, t)
                    if work < longer.get(spent + t + 1, (inf,))[0]:
                        longer[spent + t + 1] = (work, [*chosen, (bits, t)])
            plans = longer
        best = min(best, plans[max_bits + 1], key=lambda p: p[0])
    return best[1]


def signatures(hashes: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """(part, key, home, simhash): each fingerprint under every value within the threshold of its bits.

    home marks the fingerprint's own value; the others are probes.
    """
    masks = []
    for part, (bits, threshold) in enumerate(plan):
        own = sum(1 << b for b in bits)
        masks += [(part, own, sum(1 << b for b in flipped)) for k in range(threshold + 1) for flipped in combinations(bits, k)]
    table = [(np.int32(p), np.array([m, f], dtype=np.uint64).view(np.int64)) for p, m, f in masks]

    def look_up(batches):
        for batch in batches:
            values = batch.column(0).to_numpy()
            for part, (mask, flips) in table:
                columns = [np.full(len(values), part), (values & mask) ^ flips, np.full(len(values), flips == 0), values]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "key", "home", "simhash"])

    return hashes.select("simhash").mapInArrow(look_up, "part int, key long, home boolean, simhash long")


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest place that each of n places is linked to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _forest(group: np.ndarray, home: np.ndarray, side: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever is near within each group of sorted rows: one at most for each row."""
    n, root = len(values), np.arange(len(values))
    left, right, found = [], [], 0
    rows = np.arange(n - 1)
    for step in range(1, n):
        rows = rows[rows + step < n]
        rows = rows[group[rows] == group[rows + step]]
        if not len(rows):
            break
        others = rows + step
        near = (home[rows] | home[others]) & (side[rows] | side[others] == 3) & (np.bitwise_count(values[rows] ^ values[others]) <= max_bits)
        if near.any():
            left.append(rows[near])
            right.append(others[near])
            found += len(left[-1])
        if found > 1 << 20:  # fold the links found so far into one for each row
            root = _roots(n, np.concatenate([np.arange(n), *left]), np.concatenate([root, *right]))
            left, right, found = [], [], 0
    root = _roots(n, np.concatenate([np.arange(n), *left]), np.concatenate([root, *right]))
    linked = values != values[root]
    return values[linked], values[root[linked]]


def near_links(hashes: DataFrame, max_bits: int = MAX_BITS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints just as all pairs within ``max_bits`` would.

    Fingerprints that share a looked-up value are compared; of the pairs found in
    one task only a spanning forest is returned, so large groups of near copies
    give as many links as rows. A bucket over ``block_rows`` is split into blocks,
    and every two blocks meet in a group of their own.
    """
    plan = plan_search(*bit_moments(hashes), max_bits)
    rows = signatures(hashes, plan)
    large = rows.groupBy("part", "key").count().where(F.col("count") > block_rows)
    blocks = F.coalesce(F.ceil(F.col("count") / block_rows), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("simhash"), F.col("blocks")).cast("int")
    # side: 1 and 2 for the two blocks that meet, 3 for a block compared with itself
    meets = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("own", other).alias("low"), F.greatest("own", other).alias("high"), F.when(F.col("own") == other, 3).when(F.col("own") < other, 1).otherwise(2).alias("side")),
    )
    dealt = (
        rows.join(large, ["part", "key"], "left")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("meet", F.explode(meets))
        .select("part", "key", "meet.low", "meet.high", "home", "meet.side", "simhash")
        .repartition("part", "key", "low", "high")
        .sortWithinPartitions("part", "key", "low", "high")
    )

    def compare(batches):
        waiting: list[np.ndarray] = []
        for batch in batches:
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(7)]
            if waiting:
                columns = [np.concatenate(c) for c in zip(waiting, columns)]
            new = np.zeros(len(columns[0]), dtype=bool)
            for c in columns[:4]:
                new[1:] |= c[1:] != c[:-1]
            last = int(np.flatnonzero(new)[-1]) if new.any() else 0  # the last group may go on
            waiting = [c[last:] for c in columns]
            if last:
                yield links(np.cumsum(new[:last]), [c[:last] for c in columns])
        if waiting:
            yield links(np.zeros(len(waiting[0]), dtype=np.int64), waiting)

    def links(group, columns):
        a, b = _forest(group, columns[4], columns[5], columns[6], max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return dealt.mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, simhash, component_id) for every document.

    Documents link if their fingerprints differ in at most ``max_bits`` bits;
    component_id is the smallest doc_id that links reach. ``docs`` needs doc_id
    and text; other columns are ignored. Null and blank texts have fingerprint 0
    and link like any other; repeated rows stay; a null doc_id never names a group
    that has another. An empty table gives an empty result.
    """
    hashed = keep(with_simhash(docs, width))
    distinct = keep(hashed.groupBy("simhash").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(near_links(distinct, max_bits))
    members = distinct.join(linked, distinct["simhash"] == linked["node"]).select("simhash", "first_id", "component")
    firsts = members.groupBy("component").agg(F.min("first_id").alias("group_id"))
    linked_ids = members.join(firsts, "component").select("simhash", "group_id")
    # Stored, so that the last join shuffles both sides itself and can split a fingerprint that many copies share.
    ids = keep(distinct.join(linked_ids, "simhash", "left").select("simhash", F.coalesce("group_id", "first_id").alias("component_id")))
    return hashed.join(ids, "simhash").select("doc_id", "simhash", "component_id")


def keep_first_of_groups(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest doc_id stays.

    All columns stay. Rows without doc_id cannot be told apart and stay too, as do
    repeated rows of a document that stays.
    """
    groups = near_duplicate_groups(docs, width, max_bits)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")

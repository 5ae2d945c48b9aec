"""Documents whose sets of word shingles are alike, by their exact Jaccard similarity.

Two alike sets differ in few shingles. A set is therefore looked up by so many of its
rarest shingles that one of them must be shared even if all allowed differences fall
on these. A frequent shingle would bring together documents that share no more than
a common line, so frequent shingles are dealt into classes and looked up two at a
time: the looked-up part of a set grows until every class together has more shingles
than the differences could spoil. Sets that meet are compared exactly.

A value that many sets share links all of them to one of them first. Only where the
sets of a value are still in different groups after that are the rest compared.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlift.llm import bit_arrays
from cardlift.llm.components import connected_components
from cardlift.llm.storage import keep, remove_own
from cardlift.llm.word_hashes import mix, shingle_hashes, word_hashes
from cardlift.session import shared_dir

SHINGLE_WORDS = 5
# Sets are alike if 100 * shared >= PERCENT * all of their shingles.
PERCENT = 80
# A shingle is frequent above this number of documents, or above a higher one if the table of them would pass its limit.
RARE_DOCUMENTS = 8
MOST_FREQUENT = 1 << 20
# Shingles that one task counts at a time.
COUNTED_TOGETHER = 1 << 24
# 64-bit words of the parities that rule out pairs before their sets are compared.
SKETCH_WORDS = 8
FILTER_SEEDS = [11, 12, 13, 14]


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text, A-Z lower-cased; none without words."""
    lowered = [(t.as_py() or b"").lower() for t in texts.cast(pa.large_binary())]
    for start in range(0, len(lowered), 256):
        shingles, offsets = shingle_hashes(*word_hashes(lowered[start : start + 256]), width)
        for a, b in zip(offsets[:-1], offsets[1:]):
            yield np.unique(shingles[a:b])


def allowed_differences(n: int, percent: int = PERCENT) -> int:
    """How many shingles of a set of n an alike set may lack."""
    return n - -(-percent * n // 100)


def size_bands(n: int, percent: int = PERCENT) -> list[int]:
    """Powers of two that bound the sizes of the sets that a set of n has to meet from below."""
    return list(dict.fromkeys((n.bit_length() - 1, (100 * n // percent).bit_length() - 1)))


def looked_up(hashes: np.ndarray, levels: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The values under which a set is looked up; any two different alike sets share one.

    ``levels`` tell how frequent the shingles are, 0 for rare ones. All sets rank
    shingles by level and hash. A rare shingle is a value of its own. In each band of
    sizes, frequent ones belong to as many classes as a quarter of the band's least
    size, and every two of a class are a value: as many differences as it has
    shingles but one spoil it.
    """
    needed = allowed_differences(len(hashes), percent) + 1
    if needed == 1 and 100 * len(hashes) // percent == len(hashes):
        return hashes[:0]  # only an equal set is alike
    order = np.lexsort((hashes, levels))
    rare = int(np.count_nonzero(levels == 0))
    values = [mix(hashes[order[: min(rare, needed)]])]
    if rare < needed:
        frequent = hashes[order[rare:]]
        for band in size_bands(len(hashes), percent):
            kind = mix(frequent + np.uint64(band)) % np.uint64(max(1, 2**band // 4))
            again = np.ones(len(frequent), dtype=np.int64)
            again[np.unique(kind, return_index=True)[1]] = 0
            used = int(np.searchsorted(rare + np.cumsum(again), needed)) + 1
            by_kind = np.lexsort((frequent[:used], kind[:used]))
            kind, own = kind[:used][by_kind], frequent[:used][by_kind]
            for step in range(1, used):
                same = kind[step:] == kind[:-step]
                if not same.any():
                    break
                values.append(mix(own[:-step][same] * np.uint64(3) + mix(own[step:][same] + np.uint64(band))))
    return np.concatenate(values)


def _packed(values: np.ndarray) -> bytes:
    """Sorted 32-bit numbers as differences, all lowest bytes first, so that the shuffle compresses them well."""
    return np.diff(values, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()
    return np.cumsum(steps, dtype=np.uint32)


def frequent_shingles(docs: DataFrame, n_docs: int, width: int = SHINGLE_WORDS, rare: int = RARE_DOCUMENTS) -> tuple[np.ndarray, np.ndarray, int]:
    """Shingles in more than ``rare`` documents: leading bits, sorted, their levels, and the number of bits dropped.

    Every document's shingles are counted by their leading bits, 32 more than it takes
    to deal them into parts that fit a task. If more than ``MOST_FREQUENT`` are found,
    the least frequent levels count as rare: that costs comparisons, never a link.
    """
    parts = max(6, (n_docs * 512 // COUNTED_TOGETHER).bit_length())

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.sort(np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column(0), width)]))
            leading = (found >> np.uint64(64 - parts)).astype(np.int64)
            edges = np.searchsorted(leading, np.arange((1 << parts) + 1))
            short = (found >> np.uint64(32 - parts)).astype("<u4")
            own = np.flatnonzero(np.diff(edges))
            yield pa.RecordBatch.from_arrays([pa.array(own.astype(np.int32)), pa.array([_packed(short[edges[p] : edges[p + 1]]) for p in own], pa.binary())], names=["part", "shingles"])

    def count(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        values, n = np.unique(np.concatenate([_unpacked(x) for x in table["shingles"].to_pylist()]), return_counts=True)
        often = n > rare
        return pa.table({"leading": (part << 32) + values[often].astype(np.int64), "level": np.log2(n[often]).astype(np.int32)})

    counted = keep(docs.select("text").mapInArrow(deal, "part int, shingles binary").groupBy("part").applyInArrow(count, "leading long, level int"))
    least, total = 0, 0
    for level, n in sorted(map(tuple, counted.groupBy("level").count().collect()), reverse=True):
        total += n
        if total > MOST_FREQUENT:
            least = level + 1
            break
    table = counted.where(F.col("level") >= least).toPandas().sort_values("leading")
    return table["leading"].to_numpy(np.uint64), table["level"].to_numpy(np.int32), 32 - parts


def _similar_sizes(a: Column, b: Column, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _sets_of(ids: DataFrame, docs: DataFrame, width: int, schema: str, columns: Callable[[list[np.ndarray]], list[pa.Array]]) -> DataFrame:
    """What ``columns`` makes of the shingle sets of the documents in ``ids`` (column key), and perhaps of a few others."""
    power = min(27, max(10, (8 * ids.count()).bit_length()))
    words = bit_arrays.build(ids, power, FILTER_SEEDS)

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = columns(list(shingle_sets(batch.column(1), width)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=["key", *(c.split()[0] for c in schema.split(", "))])

    # The filter keeps the texts of other documents out of the shuffle.
    some = docs.where(bit_arrays.holds(words, F.col("doc_id"), power, FILTER_SEEDS)).select("doc_id", "text")
    return some.mapInArrow(hashed, f"key long, {schema}")


def _alike(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of doc_ids whose shingle sets are alike."""
    pairs = keep(pairs)
    ids = keep(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct())
    sets = _sets_of(ids, docs, width, "shingles array<long>", lambda found: [pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))])
    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(shared * 100 >= (F.size("x") + F.size("y") - shared) * percent).select("a", "b")


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, whether the number of its shingles at each of 64 * ``SKETCH_WORDS`` places is odd, as 64-bit words.

    Two sets differ in at least as many shingles as these bits differ.
    """
    places = 64 * SKETCH_WORDS
    odd = [np.bincount((s % np.uint64(places)).astype(np.int64), minlength=places) & 1 for s in sets]
    return np.packbits(np.array(odd, dtype=np.uint8).reshape(-1, places), axis=1, bitorder="little").view("<i8")


def _still_possible(open_sets: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) of different groups that share a value and may be alike, judged by size and by parities.

    Both tests are part of the join's condition, so that a large group of sets that
    are not alike gives no rows.
    """
    words = [f"w{i}" for i in range(SKETCH_WORDS)]
    ids = keep(open_sets.select(F.col("doc_id").alias("key")).distinct())
    sketches = _sets_of(ids, docs, width, ", ".join(f"{w} long" for w in words), lambda found: [pa.array(column) for column in parities(found).T])
    rows = keep(open_sets.join(sketches.withColumnRenamed("key", "doc_id"), "doc_id").select("value", "doc_id", "n", "component", *words))
    others = rows.toDF("value", *(f"other_{c}" for c in rows.columns[1:]))
    differ = sum((F.bit_count(F.col(w).bitwiseXOR(F.col(f"other_{w}"))) for w in words), F.lit(0))
    total = F.col("n") + F.col("other_n")
    may_be_alike = _similar_sizes(F.col("n"), F.col("other_n"), percent) & ((total - differ) * (100 + percent) >= total * 2 * percent)
    pairs = rows.join(others, "value").where((F.col("component") < F.col("other_component")) & may_be_alike)
    return pairs.select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b")).distinct()


def similar_groups(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT, rare: int = RARE_DOCUMENTS) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Documents link if their sets of ``width``-word shingles have a Jaccard similarity
    of at least ``percent`` / 100; a text with fewer words is one shingle.
    component_id is the smallest doc_id that links reach. ``docs`` needs doc_id and
    text; other columns are ignored. Documents without words have an empty set and
    link with nothing. Repeated rows stay. A row without doc_id joins the documents
    with an equal set only. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), xxhash.xxh3_128_digest(s.tobytes())) for s in shingle_sets(batch.column(1), width)]
            n, digests = zip(*sets) if sets else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(digests, pa.binary())], names=["doc_id", "n", "digest"])

    measured = keep(docs.mapInArrow(measure, "doc_id long, n long, digest binary"))
    firsts = keep(measured.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id")))
    copies = measured.join(firsts, "digest").where("doc_id != first_id").select("doc_id", "first_id").distinct()

    n_docs = measured.count()
    leading, levels, dropped = frequent_shingles(docs, n_docs, width, rare)
    known = docs.sparkSession.sparkContext.broadcast((leading, levels))

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leading, levels = known.value
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part, values, counts, sizes = batch.slice(start, 1000), [], [], []
                for hashes in shingle_sets(part.column(1), width):
                    level = np.zeros(len(hashes), dtype=np.int32)
                    if len(leading):
                        place = np.searchsorted(leading, hashes >> np.uint64(dropped))
                        place[place == len(leading)] = 0
                        level = np.where(leading[place] == hashes >> np.uint64(dropped), levels[place], 0)
                    values.append(looked_up(hashes, level, percent))
                    counts.append(len(values[-1]))
                    sizes.append(len(hashes))
                ids = part.column(0).take(pa.array(np.repeat(np.arange(len(counts)), counts)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(values).view(np.int64)), ids, pa.array(np.repeat(sizes, counts))], names=["value", "doc_id", "n"])

    folder = f"{shared_dir(docs.sparkSession)}/cardlift-values/{uuid.uuid4().hex}"
    docs.where("doc_id IS NOT NULL").mapInArrow(look_up, "value long, doc_id long, n long").write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    hubs = rows.groupBy("value").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub != last")
    met = keep(rows.join(keep(hubs.select("value", "hub")), "value").join(copies, "doc_id", "left_anti").select("value", "doc_id", "n", "hub"))
    remove_own(docs.sparkSession, folder)
    sizes = measured.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"))
    to_hub = met.where("doc_id != hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b"), "n").distinct().join(sizes, "a")
    to_hub = keep(to_hub.where(_similar_sizes(F.col("n"), F.col("n_a"), percent)).select("a", "b"))
    links = keep(_alike(to_hub, docs, width, percent))

    groups = connected_components(links).toDF("doc_id", "component")
    grouped = keep(met.join(groups, "doc_id", "left").select("value", "doc_id", "n", F.coalesce("component", "doc_id").alias("component")))
    still_open = keep(grouped.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("value"))
    rest = keep(grouped.join(still_open, "value"))
    pairs = _still_possible(rest, docs, width, percent)
    links = links.union(_alike(pairs.join(to_hub, ["a", "b"], "left_anti"), docs, width, percent))

    groups = connected_components(links).toDF("first_id", "component_id")
    ids = keep(firsts.join(groups, "first_id", "left").select("digest", F.coalesce("component_id", "first_id").alias("component_id")))
    return measured.join(ids, "digest", "left").select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))

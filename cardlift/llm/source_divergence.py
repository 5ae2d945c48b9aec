"""How far the wording of each source departs from the other sources of its language.

A first pass over the documents finds each language's terms that enough documents
hold. Those terms get minimal perfect hashes, dealt into shards and sent to every
task with the terms themselves, so that a second pass can count them exactly in
dense arrays, one slot a term, for each group of a language and a source.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlift.llm import perfect_hash
from cardlift.llm.storage import keep

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
# A term's share of its group is stated in billionths.
WHOLE = 1_000_000_000
# Terms of one perfect hash, and the bytes of perfect hashes that tasks hold at a time.
SHARD_TERMS = 1 << 13
# A term's number is its shard followed by its slot in this many bits.
SLOT_BITS = 32
BROADCAST_BYTES = 64 << 20
# Counters that a task holds before it hands them on.
MOST_COUNTERS = 1 << 22
# Cells of the table of sources and terms that is compared in one step.
BLOCK_CELLS = 1 << 17

# Terms are runs of A-Z, a-z and characters beyond ASCII; only A-Z are lower-cased.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in bytes(range(256)).lower())


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return (text or b"").translate(_TERM_BYTES).split()


def _columns(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Rows of a batch with the text, its last column, as bytes."""
    names = [batch.column(i).to_pylist() for i in range(batch.num_columns - 1)]
    return zip(*names, (t.as_py() for t in batch.column(batch.num_columns - 1).cast(pa.large_binary())))


def frequent_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, term) for the terms in at least ``least`` documents of a language."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in _columns(batch):
                found[lang].update(set(terms_of(text)))
            if sum(map(len, found.values())) > MOST_COUNTERS // 8:
                yield from rows(found)
                found.clear()
        yield from rows(found)

    def rows(found: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, counts in found.items():
            columns = [pa.array([lang] * len(counts), pa.string()), pa.array(counts, pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "term", "n"])

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, term string, n long")
    return counted.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("lang", "term")


def _key_hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), dtype=np.uint64, count=len(keys))


def hashed_terms(terms: DataFrame, shards: int) -> DataFrame:
    """One row for each language and shard: the levels of its perfect hash, and its terms in the order of their slots."""

    def build(table: pa.Table) -> pa.Table:
        keys = table["term"].combine_chunks()
        hashes = _key_hashes(keys.cast(pa.binary()).to_pylist())
        levels = perfect_hash.build(hashes)
        ordered = keys.take(pa.array(np.argsort(perfect_hash.slots(levels, hashes))))
        return pa.table({"lang": table["lang"][:1], "shard": table["shard"][:1], "levels": pa.array([[x.tobytes() for x in levels]], pa.list_(pa.binary())), "terms": pa.array([ordered.to_pylist()], pa.list_(pa.string()))})

    dealt = terms.withColumn("shard", (F.crc32(F.encode("term", "UTF-8")) % shards).cast("int"))
    return dealt.groupBy("lang", "shard").applyInArrow(build, "lang string, shard int, levels array<binary>, terms array<string>")


class HeldTerms:
    """The perfect hashes of one language that a task holds, side by side in one run of counters."""

    def __init__(self):
        self.size, self.parts = 0, {}

    def add(self, shard: int, levels: list[bytes], terms: list[str]) -> None:
        self.parts[shard] = (self.size, [np.frombuffer(x, "<u8") for x in levels], pa.array(terms, pa.string()).cast(pa.binary()))
        self.size += len(terms)

    def places(self, terms: list[bytes], shards: int) -> dict[bytes, int]:
        """The counter of every term; terms that the hashes were not made for get one behind the last."""
        out = np.full(len(terms), self.size, dtype=np.int64)
        hashes, shard = _key_hashes(terms), np.fromiter(map(crc32, terms), dtype=np.int64, count=len(terms)) % shards
        listed = pa.array(terms, pa.binary())
        for number, (start, levels, stored) in self.parts.items():
            own = np.flatnonzero(shard == number)
            slots = perfect_hash.slots(levels, hashes[own])
            own, slots = own[slots >= 0], slots[slots >= 0]
            same = pc.equal(stored.take(pa.array(slots)), listed.take(pa.array(own))).to_numpy(zero_copy_only=False)
            out[own[same]] = start + slots[same]
        return dict(zip(terms, out.tolist()))


def recount(docs: DataFrame, hashed: DataFrame, shards: int) -> DataFrame:
    """(lang, source, shard, slot, n) for every hashed term that occurs in a group."""
    held: dict[str, HeldTerms] = defaultdict(HeldTerms)
    for r in hashed.toLocalIterator():
        held[r.lang].add(r.shard, r.levels, r.terms)
    sent = docs.sparkSession.sparkContext.broadcast(dict(held))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense: dict[tuple[str, str], np.ndarray] = {}
        for batch in batches:
            found: dict[str, dict[str, Counter]] = defaultdict(lambda: defaultdict(Counter))
            for lang, source, text in _columns(batch):
                if lang in sent.value:
                    found[lang][source].update(terms_of(text))
            for lang, groups in found.items():
                size = sent.value[lang].size
                place = sent.value[lang].places(list(set().union(*groups.values())), shards)
                for source, counts in groups.items():
                    if (lang, source) not in dense:
                        if dense and sum(map(len, dense.values())) + size > MOST_COUNTERS:
                            yield from rows(dense)
                            dense.clear()
                        dense[lang, source] = np.zeros(size + 1, dtype=np.int64)
                    # Each term has a counter of its own; the rest share the last one, which is not read.
                    dense[lang, source][np.fromiter(map(place.__getitem__, counts), np.int64, len(counts))] += np.fromiter(counts.values(), np.int64, len(counts))
        yield from rows(dense)

    def rows(dense: dict[tuple[str, str], np.ndarray]) -> Iterator[pa.RecordBatch]:
        for (lang, source), counters in dense.items():
            for shard, (start, _, stored) in sent.value[lang].parts.items():
                own = counters[start : start + len(stored)]
                slots = np.flatnonzero(own)
                cells = pa.StructArray.from_arrays([pa.array(slots.astype(np.int32)), pa.array(own[slots])], names=["slot", "n"])
                packed = pa.ListArray.from_arrays(pa.array([0, len(slots)], pa.int32()), cells)
                yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([source]), pa.array([shard], pa.int32()), packed], names=["lang", "source", "shard", "cells"])

    packed = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, shard int, cells array<struct<slot: int, n: long>>")
    # Counters travel packed; a source that holds much of the corpus is still spread over its shards.
    counted = packed.repartition("lang", "source", "shard").select("lang", "source", "shard", F.inline("cells"))
    return counted.groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n"))


def term_counts(docs: DataFrame, terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Occurrences of the terms in each group as (lang, source, slot, n), and the terms as (lang, slot, term).

    Tasks hold at most about ``BROADCAST_BYTES`` of perfect hashes; a larger set of
    terms is counted part by part, each in a pass of its own over the documents.
    """
    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("term") + 16).alias("bytes"))
    most, size = sizes.agg(F.max("n"), F.sum("bytes")).first()
    shards = -(-(most or 1) // SHARD_TERMS)
    passes = min(shards, -(-(size or 1) // BROADCAST_BYTES))
    hashed = keep(hashed_terms(terms, shards))
    counts = reduce(DataFrame.union, (recount(docs, hashed.where(F.col("shard") % passes == k), shards) for k in range(passes)))
    slot = (F.shiftleft(F.col("shard").cast("long"), SLOT_BITS) + F.col("slot")).alias("slot")
    names = hashed.select("lang", "shard", F.posexplode("terms").alias("slot", "term"))
    return keep(counts.select("lang", "source", slot, "n")), keep(names.select("lang", slot, "term"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + the smoothed share of a term in billionths, rounded down; exact for any count."""
    return F.lit(1) + F.call_function("div", F.lit(WHOLE).cast("decimal(10,0)") * (n + 1).cast("decimal(20,0)"), (total + terms).cast("decimal(20,0)"))


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _pair_sums(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the distance of two sources summed over all terms of their language.

    The table of sources and terms is compared block by block, each block with a
    bounded number of cells. A block lists the share of every term that a source
    uses and, without a slot, the share that the source gives to any other term.
    """
    used = shares.select("lang", F.pmod(F.xxhash64("slot"), "blocks").alias("block"), "source", "slot", "share")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    unseen = groups.where("terms > 0").select("lang", every.alias("block"), "source", F.lit(None).cast("long").alias("slot"), _share(F.lit(0), F.col("total"), F.col("terms")).alias("share"))
    packed = used.union(unseen).groupBy("lang", "block").agg(F.collect_list(F.struct("source", "slot", "share")).alias("cells"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                cells = pa.RecordBatch.from_struct_array(cells.values)
                other = cells.filter(pc.is_null(cells["slot"]))
                cells = cells.filter(pc.is_valid(cells["slot"]))
                names = other["source"]
                slots, column = np.unique(cells["slot"].to_numpy(), return_inverse=True)
                table = np.repeat(other["share"].to_numpy()[:, None], len(slots), axis=1)
                table[pc.index_in(cells["source"], names).to_numpy(), column] = cells["share"].to_numpy()
                for i, name in enumerate(names.to_pylist()):
                    sums = ((table[i] - table) ** 2 // table).sum(axis=1)
                    columns = [pa.array([x] * len(names), pa.string()) for x in (lang, name)]
                    yield pa.RecordBatch.from_arrays([*columns, names, pa.array(sums)], names=["lang", "source", "item", "value"])

    sums = packed.select("lang", "cells").mapInArrow(compare, "lang string, source string, item string, value long")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source's wording apart.

    ``docs`` needs text, lang and source; nulls count as empty and other columns are
    ignored. A term's share of a group is 1 + floor(10**9 (n + 1) / (N + V)), for n
    occurrences of it, N of all V terms that at least ``least`` documents of the
    language hold; the distance of share p from q is floor((p - q)**2 / q). Part
    'pair' ranks the other sources of the language by their distance summed over all
    terms; a language without terms gives 0. Part 'term' ranks the ``top`` terms that
    the source uses more than its language does. Ties rank by item; repeated
    documents count each time. An empty table gives an empty result.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = keep(frequent_terms(docs, least))
    counts, names = term_counts(docs, terms)
    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    found = docs.select("lang", "source").distinct()
    blocks = F.ceil(F.col("terms") * F.col("sources") / BLOCK_CELLS).alias("blocks")
    groups = keep(
        found.join(totals, ["lang", "source"], "left").join(found.groupBy("lang").agg(F.count(F.lit(1)).alias("sources")), "lang").join(sizes, "lang", "left")
        .withColumns({"total": F.coalesce("total", F.lit(0)), "terms": F.coalesce("terms", F.lit(0))})
        .select("lang", "source", "total", "terms", blocks)
    )
    share = _share(F.col("n"), F.col("total"), F.col("terms")).alias("share")
    shares = keep(counts.join(groups, ["lang", "source"]).select("lang", "source", "slot", share, "blocks"))

    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source != item").join(_pair_sums(shares, groups), ["lang", "source", "item"], "left")

    usual = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.first("terms").alias("terms"))
    usual = counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).join(usual, "lang").select("lang", "slot", _share(F.col("n"), F.col("total"), F.col("terms")).alias("usual"))
    marked = shares.join(usual, ["lang", "slot"]).where("share > usual").join(names.withColumnRenamed("term", "item"), ["lang", "slot"])

    first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")).withColumn("rank", F.row_number().over(first))
    marked = marked.select("lang", "source", F.lit("term").alias("part"), "item", _distance(F.col("share"), F.col("usual")).alias("value"))
    return pairs.union(marked.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top))

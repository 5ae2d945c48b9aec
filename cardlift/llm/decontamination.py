"""Benchmark decontamination by spaced-seed hashing.

A mask picks some of a run of consecutive tokens and ignores the others, so a hash
of the picked ones survives substitutions at ignored places. Documents and
benchmark items that share such a hash are compared around the hit, token by
token. The two masks are chosen so that any 13 aligned tokens with up to two
substitutions share at least one hash. Shorter items have masks of their own, over
the whole item.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlift.llm import bit_arrays
from cardlift.llm.storage import keep

MASKS = ((0, 1, 2, 3, 6, 7), (0, 1, 3, 5, 6, 7))
SPAN = 8
WINDOW = 13
LEAST_SHARE = 0.8
# The filter that keeps most of the corpus out of the join has 16 or more bits for each key,
# which lets at most one other key in 16 pass. Its size stays between 512 KB and 32 MB, given
# as log2 of its bits; beyond 16 million keys more pass, and the join still decides alone.
BITS_PER_KEY = 16
FILTER_POWERS = (22, 28)
FILTER_SEEDS = [1]
# Documents are removed for items of at least so many tokens: a shorter one may be a mere name.
LEAST_REMOVING_TOKENS = 4


# Scripts that put no spaces between words, and a quick test for texts that may have them.
_UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
_MAY_BE_UNSPACED = r"[\u0E00-\u1FFF\u2E80-\x{10FFFF}]"


def tokens(text: Column) -> Column:
    """Lower-cased runs of letters, their marks and digits; single characters in scripts without spaces between words."""
    apart = F.when(text.rlike(_MAY_BE_UNSPACED), F.regexp_replace(text, _UNSPACED, " $1 ")).otherwise(text)
    return F.array_remove(F.split(F.lower(apart), r"[^\p{L}\p{M}\p{N}]+"), "")


def masks(length: int) -> list[tuple[int, ...]]:
    """Places of the tokens that each seed of a whole item picks.

    The places are dealt into one more than twice as many parts as tokens may
    change, and each seed leaves out as many parts as that, so some seed leaves out
    every changed token.
    """
    changes = length - ceil(LEAST_SHARE * length) if length >= SPAN else 0
    parts = 2 * changes + 1
    return [tuple(k for k in range(length) if k % parts not in out) for out in combinations(range(parts), changes)]


def _seeds(rows: DataFrame, kept: list[str], lengths: list[int]) -> tuple[DataFrame, dict[int, list[str]]]:
    """A row for every token with its place and the hashes of the run that begins there.

    The hashes' names are given by item length; a hash is null where the text ends
    within the run. ``WINDOW`` stands for all items of that length or more.
    """
    picked = {n: (SPAN, MASKS) if n == WINDOW else (n, masks(n)) for n in lengths}
    shifted = F.arrays_zip(*(F.slice("tokens", k + 1, F.size("tokens")).alias(f"t{k}") for k in range(max(span for span, _ in picked.values()))))
    runs = rows.where(F.size("tokens") > 0).select(*kept, "tokens", F.posexplode(shifted).alias("place", "run"))
    hashes = {
        f"seed{n}_{m}": F.when(F.col("run")[f"t{span - 1}"].isNotNull(), F.xxhash64(F.lit(n), F.lit(m), *(F.col("run")[f"t{k}"] for k in mask)))
        for n, (span, choices) in picked.items() for m, mask in enumerate(choices)
    }
    names = {n: [f"seed{n}_{m}" for m in range(len(choices))] for n, (_, choices) in picked.items()}
    return runs.select(*kept, "tokens", "place", *(h.alias(name) for name, h in hashes.items())), names


def _around(place: Column) -> list[Column]:
    """The tokens within a window of a run, and how many of them come before it."""
    before = F.least(place, F.lit(WINDOW - 1))
    return [F.slice("tokens", place - before + 1, before + SPAN + WINDOW - 1), before]


def _best_share(a: Column, b: Column, needed: Column) -> Column:
    """The largest share of equal tokens over all windows of two aligned runs."""
    equal = F.zip_with(a, b, lambda x, y: F.when(x == y, 1).otherwise(0))
    starts = F.sequence(F.lit(1), F.size(equal) - needed + 1)
    sums = F.transform(starts, lambda s: F.aggregate(F.slice(equal, s, needed), F.lit(0), lambda total, x: total + x))
    return F.when(F.size(equal) >= needed, F.array_max(sums) / needed).otherwise(0.0)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, share): the documents that hold a passage of a benchmark item.

    They share a window of 13 aligned tokens, or the whole of a shorter item, of
    which at least 80 percent are equal; share is the best window's. Items under 8
    tokens have to be there unchanged. ``docs`` needs
    doc_id and text, ``benchmark`` item_id and text; other columns are ignored.
    Case, punctuation and white space don't count. Null texts and items without
    a token match nothing; repeated rows give one row, and rows without an id are
    reported with a null one.
    """
    rows = benchmark.select("item_id", tokens(F.col("text")).alias("tokens")).where(F.size("tokens") > 0)
    needed = F.least(F.size("tokens"), F.lit(WINDOW))
    short = {r.n for r in rows.select(needed.alias("n")).distinct().collect() if r.n < WINDOW}
    items, seeds = _seeds(rows, ["item_id"], [*sorted(short), WINDOW])
    own = F.array(*seeds[WINDOW])
    for n in short:
        own = F.when(needed == n, F.when(F.col("place") == 0, F.array(*seeds[n]))).otherwise(own)
    item_around, item_before = _around(F.col("place"))
    items = items.select("item_id", item_around.alias("item_tokens"), item_before.alias("item_before"), needed.alias("needed"), F.explode(own).alias("key")).where("key IS NOT NULL")
    keys = keep(items.select("key").distinct())
    power = min(max(FILTER_POWERS[0], ceil(log2(BITS_PER_KEY * max(1, keys.count())))), FILTER_POWERS[1])
    known = bit_arrays.build(keys, power, FILTER_SEEDS)
    runs, _ = _seeds(docs.select("doc_id", tokens(F.col("text")).alias("tokens")), ["doc_id"], [*sorted(short), WINDOW])
    runs = runs.select("doc_id", "tokens", "place", F.explode(F.array(*(s for names in seeds.values() for s in names))).alias("key"))
    doc_around, doc_before = _around(F.col("place"))
    runs = runs.where(F.col("key").isNotNull() & bit_arrays.holds(known, F.col("key"), power, FILTER_SEEDS)).select("doc_id", doc_around.alias("doc_tokens"), doc_before.alias("doc_before"), "key")
    before = F.least("doc_before", "item_before")
    length = F.least(F.size("doc_tokens") - F.col("doc_before"), F.size("item_tokens") - F.col("item_before")) + before
    share = _best_share(F.slice("doc_tokens", F.col("doc_before") - before + 1, length), F.slice("item_tokens", F.col("item_before") - before + 1, length), F.col("needed"))
    hits = runs.join(items, "key").select("doc_id", "item_id", share.alias("share"))
    return hits.where(F.col("share") >= LEAST_SHARE).groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def keep_uncontaminated(docs: DataFrame, benchmark: DataFrame, least_tokens: int = LEAST_REMOVING_TOKENS) -> DataFrame:
    """The documents without a benchmark passage, with all columns. Rows without doc_id stay.

    Items under ``least_tokens`` tokens remove nothing, because clean documents hold them too.
    """
    telling = benchmark.where(F.size(tokens(F.col("text"))) >= least_tokens)
    found = contaminated(docs, telling).select(F.col("doc_id").alias("found_id")).distinct()
    return docs.join(found, docs["doc_id"] == found["found_id"], "left_anti")

"""URL rules and host lists held in a cascade of Bloom filters.

A single Bloom filter sometimes takes a key for a listed one. If every key that can
ever be asked for is known, the mistakes can be listed too: the first filter holds
the listed keys, the second the other keys that pass the first, the third the
listed keys that pass the second, and so on until no mistake is left. A key's
answer is then exact, needs no join, and the filters stay far smaller than the
list. Here the keys are all hosts and rule-like host and path beginnings of the
corpus itself.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlift.llm import bit_arrays
from cardlift.llm.storage import keep

BLOCK, ALLOW = "block", "allow"
# Host names with one of these words between dots and hyphens are listed as unwanted.
UNWANTED_HOST_WORDS = ("adult", "bets", "casino", "gambling", "pills", "porn", "spam", "xxx")

BITS_FOR_KEY = 8
HASHES = 3
SMALLEST_POWER, LARGEST_POWER = 12, 27  # 512 bytes to 16 MB for each filter


class Cascade:
    """Exact membership of any key of a known universe."""

    def __init__(self, universe: DataFrame, listed: DataFrame):
        """Both have distinct strings in the column ``key``; only listed keys within the universe matter.

        A level whose keys outgrow the largest filter raises ValueError: such a list
        calls for a join.
        """
        inside = universe.join(listed.withColumn("listed", F.lit(True)), "key", "left").select("key", F.coalesce("listed", F.lit(False)).alias("listed"))
        rest, self.levels = keep(inside), []
        while True:
            holding = len(self.levels) % 2 == 0  # whether this level holds listed keys or mistakes
            own = rest.where(F.col("listed") == holding)
            n = own.count()
            if not n:
                break
            power = max(SMALLEST_POWER, ceil(log2(BITS_FOR_KEY * n)))
            if power > LARGEST_POWER:
                raise ValueError(f"{n} keys exceed the largest filter; use a join for a list of this size")
            seeds = [len(self.levels) * HASHES + i for i in range(HASHES)]
            level = (bit_arrays.build(own, power, seeds), power, seeds)
            self.levels.append(level)
            # The next level tells the other keys that pass this one from this one's own.
            rest = keep(rest.where((F.col("listed") == holding) | bit_arrays.holds(level[0], F.col("key"), power, seeds)))

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed; a null key is not."""
        found = F.lit(len(self.levels) % 2 == 1)
        for i in reversed(range(len(self.levels))):
            words, power, seeds = self.levels[i]
            found = F.when(bit_arrays.holds(words, key, power, seeds), found).otherwise(i % 2 == 1)
        return key.isNotNull() & found


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, with A-Z lower-cased."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    return F.coalesce(F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    return F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(pages: DataFrame, rules: dict[str, str], host_words: tuple[str, ...] = UNWANTED_HOST_WORDS) -> DataFrame:
    """All columns of ``pages`` with host, path, rule and verdict.

    ``rules`` maps host and path, like ``example.com/de/``, to ``block`` or
    ``allow``. A rule fits its host and all subdomains where the url's path starts
    with the rule's; the longest decides. Without a fitting rule a url is blocked if
    its host has an unwanted word, and else allowed. A null url, or one without
    ``://``, has an empty host and path and is allowed. Columns already named host,
    path, rule or verdict are replaced; repeated rows stay.
    """
    parsed = pages.drop("host", "path", "rule", "verdict").withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    # Only as many labels and path characters as some rule has can match one.
    shapes = sorted({(rule.split("/")[0].count(".") + 1, len(rule) - rule.index("/")) for rule in rules})
    keys = [F.when(F.length("path") >= n, F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, n))) for labels, n in shapes]
    # Host names have no slash and rules do, so both fit in one universe.
    universe = keep(parsed.select(F.explode(F.array(F.col("host"), *keys)).alias("key")).where("key IS NOT NULL").distinct())
    spark = pages.sparkSession
    named = {verdict: spark.createDataFrame([(r,) for r, v in sorted(rules.items()) if v == verdict], "key string") for verdict in (BLOCK, ALLOW)}
    unwanted = universe.where(~F.col("key").contains("/") & F.arrays_overlap(F.split("key", "[.-]"), F.array(*map(F.lit, host_words))))
    blocked, allowed = Cascade(universe, named[BLOCK].union(unwanted)), Cascade(universe, named[ALLOW])
    fits = [F.when(blocked.holds(k), F.struct(F.length(k).alias("length"), k.alias("rule"), F.lit(BLOCK).alias("verdict"))).when(allowed.holds(k), F.struct(F.length(k).alias("length"), k.alias("rule"), F.lit(ALLOW).alias("verdict"))) for k in keys]
    longest = F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    judged = parsed.withColumn("longest_rule", longest)
    default = F.when(blocked.holds(F.col("host")), BLOCK).otherwise(ALLOW)
    return judged.withColumn("rule", F.col("longest_rule.rule")).withColumn("verdict", F.coalesce("longest_rule.verdict", default)).drop("longest_rule")

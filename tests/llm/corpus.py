"""Small made-up corpora for the operator tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = ["ka", "lo", "mi", "ner", "tu", "sha", "ri", "pon", "é", "vo"]


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def text(seed: int, n: int = 60) -> str:
    return " ".join(words(random.Random(seed), n))


# Nulls, blanks, short, repeated and unusual texts that every operator has to take.
ODD_TEXTS = [None, "", "   \n\t", "one", "two words", "\x00́ e x \U0001f600", "same text here again " * 3, "same text here again " * 3, "x" * 5000, "word " * 4000]


def documents(spark: SparkSession, texts: list[str | None], clash: bool = True, slices: int = 3) -> DataFrame:
    """doc_id and text, and with ``clash`` columns whose names operators might use themselves."""
    rows = [(i, t, "en", "s", 1, "a", "b", 0) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, simhash string, bucket string, start long")
    return (df if clash else df.select("doc_id", "text", "lang", "source", "n_chars")).repartition(slices)

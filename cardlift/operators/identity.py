"""Which registrations belong to one person, from shared details and without comparing pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlift.functions.text import normalize_category
from cardlift.session import ensure_checkpoint_dir

# Accented vowels and their plain forms; ñ is a letter of its own.
ACCENTED, PLAIN = "áéíóúü", "aeiouu"
# Names of so many words still tell people apart when one word is left out or misspelt.
SPARE_WORD_NAMES = (3, 8)


def name_words(name: Column) -> Column:
    """Distinct words of a name in alphabetical order, without case and accents; null for a name without words."""
    words = F.array_sort(F.array_distinct(F.split(F.translate(normalize_category(name), ACCENTED, PLAIN), " ")))
    return F.nullif(F.array_remove(words, ""), F.array().cast("array<string>"))


def registrations_with_details(customers: DataFrame) -> DataFrame:
    """One row per customer id and set of personal details, with its number of rows.

    ``registration`` names it by the customer id and a digest of the details.
    """
    digits = F.nullif(F.regexp_replace("cedula", "[^0-9]", ""), F.lit(""))
    known = customers.where(F.col("cliente_id").isNotNull()).select(
        "cliente_id", digits.alias("cedula"), name_words(F.col("nombre")).alias("words"), F.col("fecha_nacimiento").alias("born")
    )
    details = F.to_json(F.struct("cedula", "words", "born"))
    return (
        known.groupBy("cliente_id", "cedula", "words", "born")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("registration", F.concat_ws("#", "cliente_id", F.substring(F.md5(details), 1, 12)))
    )


def _shared_details(found: DataFrame) -> DataFrame:
    """(registration, detail): two registrations with an equal detail are the same person's.

    Under one customer id, an equal national id or name is enough. Across ids it takes the
    national id with the name, or with the birth date and all words of the name but one.
    Name and birth date do without the national id where they go with only one.
    """
    name, n = F.array_join("words", " "), F.size("words")
    no = F.lit(None).cast("string")

    def detail(kind: str, *parts: Column) -> Column:
        complete = [part.isNotNull() for part in parts]
        whole = complete[0]
        for part in complete[1:]:
            whole = whole & part
        return F.when(whole, F.md5(F.concat_ws("|", F.lit(kind), *parts)))

    cedula, born, owner = F.col("cedula"), F.col("born").cast("string"), F.col("cliente_id")
    spare = F.when(
        n.between(*SPARE_WORD_NAMES),
        F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.array_join(F.filter("words", lambda _, j: j != i), " ")),
    )
    less_one = F.transform(F.coalesce(spare, F.array(name)), lambda rest: detail("spare", cedula, born, rest))
    sure = F.array(detail("own national id", owner, cedula), detail("own name", owner, name), detail("national id", cedula, name))
    direct = found.select("registration", F.explode(F.array_compact(F.concat(sure, less_one))).alias("detail"))

    by_birth = found.select("registration", "cedula", F.when(n >= SPARE_WORD_NAMES[0], detail("birth", born, name)).otherwise(no).alias("detail"))
    by_birth = by_birth.where("detail IS NOT NULL")
    single = by_birth.groupBy("detail").agg(F.min("cedula").alias("a"), F.max("cedula").alias("b")).where("a <=> b").select("detail")
    return direct.union(by_birth.join(single, "detail").select("registration", "detail")).distinct()


def same_person(found: DataFrame) -> DataFrame:
    """Add ``person_id``, the smallest registration reachable over shared details.

    Each step passes the smallest label on through every detail and registration; people
    have few registrations, so the labels settle after a few steps. Rows that share a
    detail meet only in its minimum.
    """
    ensure_checkpoint_dir(found.sparkSession)
    links = _shared_details(found).withColumn("person_id", F.col("registration")).checkpoint()
    while True:
        lowest = links.groupBy("detail").agg(F.min("person_id").alias("low")).checkpoint()
        reached = links.join(lowest, "detail").groupBy("registration").agg(F.min("low").alias("low"))
        moved = links.join(reached, "registration").select("registration", "detail", F.col("low").alias("person_id"), (F.col("low") < F.col("person_id")).alias("moved")).checkpoint()
        links = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    labels = links.groupBy("registration").agg(F.min("person_id").alias("person_id"))
    return found.join(labels, "registration", "left").withColumn("person_id", F.coalesce("person_id", "registration"))

"""Bronze to silver: per-table cleaning recipes and integrity flags.

Every recipe is: missing tokens to null, column rules, one deduplication of
whole rows, and flags. The rules are deterministic per row, so removing
repeated rows once, after the rules, equals removing them before and after.
Flags are left joins against distinct keys and never add or drop rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cardlift.functions.parsing import parse_amount, parse_boolean, parse_mixed_timestamp
from cardlift.functions.text import (
    normalize_card_type,
    normalize_category,
    normalize_transaction_type,
    null_pseudo_missing,
)


def normalize_pseudo_missing(df: DataFrame) -> DataFrame:
    """In every string column, null the missing tokens; one projection for all columns."""
    return df.select(
        *[
            null_pseudo_missing(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


# A key with at least this share of all rows is dealt over HOT_KEY_PARTS parts.
HOT_KEY_SHARE = 0.005
HOT_KEY_PARTS = 200


def _apply(df: DataFrame, rules: dict[str, object]) -> DataFrame:
    """One projection applying a column -> rule map; other columns pass through in order."""
    return df.select(*[rules[c](F.col(c)).alias(c) if c in rules else F.col(c) for c in df.columns])


def flag_missing_parent(
    df: DataFrame, keys: DataFrame, key: str, flag: str, parent_key: str | None = None, key_parts: int = 1
) -> DataFrame:
    """Add a never-null ``flag``: the key is non-null and matches no parent key.

    ``keys`` holds the parent keys; it is reduced to distinct non-null values
    before the join so the join cannot fan out. Every row of ``df`` is kept.
    ``key_parts`` above 1 repeats the parent keys so often and deals the rows of one
    key over as many parts, for plans in which Spark does not split a hot key itself.
    """
    parent_key = parent_key or key
    hits = (
        keys.select(F.col(parent_key).alias("_parent_key"))
        .where(F.col("_parent_key").isNotNull())
        .distinct()
        .withColumn("_has_parent", F.lit(True))
    )
    matches = df[key] == hits["_parent_key"]
    if key_parts > 1:
        # A cross join, because Spark's size estimate counts its copies but not those of explode:
        # the copies of a large parent table would be taken for a small one and broadcast.
        hits = hits.crossJoin(df.sparkSession.range(key_parts).withColumnRenamed("id", "_part"))
        matches = matches & (F.pmod(F.xxhash64(*df.columns), F.lit(key_parts)) == hits["_part"])
    joined = df.join(hits, matches, "left")
    return joined.withColumn(
        flag, F.col(key).isNotNull() & F.col("_has_parent").isNull()
    ).drop("_parent_key", "_has_parent", "_part")


def distinct_with_parent_flag(df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """The distinct rows of ``df`` with the ``flag`` of ``flag_missing_parent``, in one shuffle of its rows.

    Equal rows share their key, so the rows dealt out by key for the join already lie
    together for the deduplication. Rows of a frequent key, or of none, are dealt over many
    parts by their content, and only the frequent parent keys are repeated for them. The
    join hashes the parent keys of each part, so it neither sorts the rows nor gathers a
    parent table in the Spark driver, whatever size Spark expects of it.
    """
    hot = [value for value in df.select(key).freqItems([key], HOT_KEY_SHARE).first()[0] if value is not None]
    parents = keys.select(F.col(key).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    parts = F.when(F.col("_parent_key").isin(hot), F.sequence(F.lit(0), F.lit(HOT_KEY_PARTS - 1))).otherwise(F.array(F.lit(0)))
    parents = parents.select("_parent_key", F.explode(parts).alias("_parent_part")).hint("shuffle_hash")
    spread = F.col(key).isNull() | F.col(key).isin(hot)
    dealt = df.withColumn("_part", F.when(spread, F.pmod(F.xxhash64(*df.columns), F.lit(HOT_KEY_PARTS)).cast("int")).otherwise(0))
    joined = dealt.join(parents, (F.col(key) == F.col("_parent_key")) & (F.col("_part") == F.col("_parent_part")), "left")
    missing = (F.col(key).isNotNull() & F.col("_parent_key").isNull()).alias(flag)
    return joined.select(*df.columns, "_part", missing).dropDuplicates().drop("_part")


def clean_customers(raw: DataFrame) -> DataFrame:
    """Customer master: categories normalised, birth date and registration parsed."""
    df = normalize_pseudo_missing(raw)
    df = _apply(
        df,
        {
            "fecha_nacimiento": lambda c: F.to_date(parse_mixed_timestamp(c)),
            "ciudad": normalize_category,
            "canal_adquisicion": normalize_category,
            "estado_cuenta": normalize_category,
            "fecha_registro": parse_mixed_timestamp,
        },
    )
    return df.dropDuplicates()


def clean_merchant_catalog(raw: DataFrame) -> DataFrame:
    """Merchant catalog: category normalised; names and codes unchanged."""
    df = normalize_pseudo_missing(raw)
    return _apply(df, {"categoria": normalize_category}).dropDuplicates()


def clean_cards(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Cards: type mapped to fisica or virtual, times parsed, orphan holders flagged."""
    df = normalize_pseudo_missing(raw)
    df = _apply(
        df,
        {
            "tipo": normalize_card_type,
            "fecha_emision": parse_mixed_timestamp,
            "fecha_activacion": parse_mixed_timestamp,
        },
    )
    return distinct_with_parent_flag(df, customers, "cliente_id", "is_orphan_customer")


def clean_transactions(raw: DataFrame, customers: DataFrame, merchants: DataFrame, key_parts: int = 1) -> DataFrame:
    """Transactions: type, refund flag, amount and time parsed; orphans and unknown merchants flagged.

    ``key_parts`` is that of ``flag_missing_parent``, for a stream.
    """
    df = normalize_pseudo_missing(raw)
    df = _apply(
        df,
        {
            "fecha": parse_mixed_timestamp,
            "monto": parse_amount,
            "tipo_transaccion": normalize_transaction_type,
            "es_devolucion": parse_boolean,
        },
    )
    if df.isStreaming:
        df = flag_missing_parent(df.dropDuplicates(), customers, "cliente_id", "is_orphan_customer", key_parts=key_parts)
    else:
        df = distinct_with_parent_flag(df, customers, "cliente_id", "is_orphan_customer")
    return flag_missing_parent(df, merchants, "comercio_codigo", "is_uncatalogued_merchant", key_parts=key_parts)


def clean_marketing_interactions(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Contacts: campaign and channel normalised, response parsed (unknown stays null)."""
    df = normalize_pseudo_missing(raw)
    df = _apply(
        df,
        {
            "campana": normalize_category,
            "canal": normalize_category,
            "respondio": parse_boolean,
            "fecha_contacto": parse_mixed_timestamp,
        },
    )
    return distinct_with_parent_flag(df, customers, "cliente_id", "is_orphan_customer")


def clean_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean all five raw tables; the flags refer to the cleaned master and catalog."""
    customers = clean_customers(raw["bank_customers"])
    merchants = clean_merchant_catalog(raw["merchant_catalog"])
    return {
        "customers": customers,
        "cards": clean_cards(raw["cards"], customers),
        "transactions": clean_transactions(raw["card_transactions"], customers, merchants),
        "marketing_interactions": clean_marketing_interactions(raw["marketing_interactions"], customers),
        "merchant_catalog": merchants,
    }

"""Personal data: direct identifiers by pattern, revealing terms by information content.

E-mail and IP addresses, payment cards and phone numbers are found by their form. A
term can give such an entity away even where the entity itself is removed. How much
it tells is measured over the corpus: the pointwise mutual information of term and
entity, as a share of the entity's information content. Every word of a text that
holds the entity is measured, and those that tell at least ``DISCLOSURE`` of it are
reported and generalised too, in every text: they name the entity without it as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlift.llm import bit_arrays
from cardlift.llm.storage import keep

KINDS = ("email", "ip", "card", "phone", "term")
# Share of an entity's information that a term may tell before it is removed.
DISCLOSURE = 0.9
# Different texts that have to hold a term and an entity together.
LEAST_TEXTS = 3
FILTER_POWER, FILTER_SEEDS = 22, [1, 2]

# Possessive repeats and the look-behinds keep matching linear on long texts; \G lets
# a match start where the last one ended.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_WORD = r"[\p{L}\p{M}\p{N}_]++"
_NO_WORD = r"[^\p{L}\p{M}\p{N}_]+"

SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?:\.|$)){4}")
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str, kind: str, wanted: Column | None = None) -> Column:
    """Valid spans of one kind, from the matches and the gaps between them; with ``wanted`` only of these values."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(state, part):
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), part["value"].alias("value"))
        good = part["value"].isNotNull() & (_valid(kind, part["value"]) if wanted is None else F.array_contains(wanted, part["value"]))
        return F.struct(end.alias("at"), F.when(good, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(parts, start, add, lambda state: state["spans"])


def identifiers(text: Column) -> Column:
    """All direct identifiers of a text in order; none for a null text."""
    none = F.array().cast(SPANS)
    email = F.when(text.contains("@"), _matches(text, PATTERNS["email"], "email")).otherwise(none)
    phone = F.when(text.contains("+"), _matches(text, PATTERNS["phone"], "phone")).otherwise(none)
    numbers = F.when(text.rlike("[0-9]"), F.concat(_matches(text, PATTERNS["ip"], "ip"), _matches(text, PATTERNS["card"], "card"))).otherwise(none)
    return F.array_sort(F.concat(email, numbers, phone))


def _no_pieces() -> Column:
    """Start of cutting a text into pieces, which are joined once: many spans then don't copy a long text each time."""
    return F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))


def _blanked(text: Column, spans: Column) -> Column:
    """The text with blanks in place of the spans, so that all other places stay."""

    def blank(state, span):
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        blanks = F.repeat(F.lit(" "), span["end"] - F.greatest(span["start"], state["at"]))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.array_append(state["out"], F.concat(kept, blanks)).alias("out"))

    rest = F.aggregate(spans, _no_pieces(), blank, lambda state: F.concat(F.array_join(state["out"], ""), F.substring(text, state["at"] + 1, F.lit(2**31 - 1))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def _words() -> Column:
    """A row for each different word of a text outside its identifiers."""
    return F.explode(F.array_distinct(F.split(_blanked(F.col("text"), F.col("direct")), _NO_WORD))).alias("term")


def _count_texts(rows: DataFrame, by: list[str], name: str) -> DataFrame:
    """In how many different texts each group stands, from one row for each document and group.

    Only texts that may have copies (column copied) are told apart by their key; the
    rows of all others are counted where they are.
    """
    counted = rows.groupBy(*by, F.when(F.col("copied"), F.col("text_key")).alias("copy")).agg(F.count("*").alias("n_rows"))
    return counted.groupBy(*by).agg(F.sum(F.when(F.col("copy").isNull(), F.col("n_rows")).otherwise(1)).alias(name))


def _filter(keys: DataFrame, column: str) -> Column:
    """Whether ``column`` may be one of the keys; a filter of fixed size, whose false is certain."""
    return bit_arrays.holds(bit_arrays.build(keys.select(F.col(column).alias("key")), FILTER_POWER, FILTER_SEEDS), F.col(column), FILTER_POWER, FILTER_SEEDS)


def revealing_terms(texts: DataFrame) -> DataFrame:
    """(term): the terms that tell too much about an entity in the same texts.

    ``texts`` has text_key, text and direct, the text's identifiers. Copies of a text
    count once. An entity in fewer than ``LEAST_TEXTS`` texts can't have a term
    that often beside it, and one in every text has no information to give away.
    Entities that stand in exactly the same texts, such as the addresses of one list,
    have the same terms and are measured as one.
    """
    keys = texts.groupBy("text_key").agg(F.count("*").alias("copies"))
    n = keys.agg(F.count("*").cast("double")).scalar()
    entities = keep(texts.where(F.size("direct") > 0).select("text_key", F.explode(F.array_distinct("direct.value")).alias("entity")).distinct())
    same_texts = F.xxhash64(F.count("*"), F.sum(F.col("text_key").cast("decimal(20,0)")), F.bit_xor(F.xxhash64("text_key", F.lit(1)))).alias("texts_id")
    groups = entities.groupBy("entity").agg(F.count("*").alias("n_entity"), same_texts).where((F.col("n_entity") >= LEAST_TEXTS) & (F.col("n_entity") < n))
    held = keep(entities.join(groups, "entity").select("text_key", "texts_id", "n_entity").distinct())

    words = keep(texts.where(F.size("direct") > 0).where(_filter(held.select("text_key").distinct(), "text_key")).select("text_key", _words()).where(F.col("term").rlike(r"\p{L}")).distinct())
    # A term in more texts than this tells less than DISCLOSURE of the entity, however often both meet.
    most = F.pow("n_entity", F.lit(DISCLOSURE)) * F.pow(n, F.lit(1 - DISCLOSURE)) * (1 + 1e-9)
    seen = words.groupBy("term").agg(F.count("*").alias("n_seen")).where(F.col("n_seen") >= LEAST_TEXTS)
    pairs = words.join(seen, "term").join(held, "text_key").where(F.col("n_seen") <= most)
    together = keep(pairs.groupBy("texts_id", "n_entity", "term").agg(F.count("*").alias("n_both")).where(F.col("n_both") >= LEAST_TEXTS))

    texts = texts.withColumn("copied", _filter(keys.where("copies > 1"), "text_key"))
    n_term = _count_texts(texts.select("text_key", "copied", _words()).where(_filter(together.select("term").distinct(), "term")), ["term"], "n_term")
    told = F.log2(n * F.col("n_both") / (F.col("n_term") * F.col("n_entity")))
    return together.join(n_term, "term").where(told >= DISCLOSURE * F.log2(n / F.col("n_entity"))).select("term").distinct()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` with spans: the identifiers, and the terms that reveal one, wherever they stand.

    A span has start and end in code points (end exclusive), kind and value; spans
    are ordered by start, then kind. Only the column text is read, and a column
    already named spans is replaced. A null text has no spans; repeated rows stay.
    """
    texts = docs.select("text").where("text IS NOT NULL").select(F.xxhash64("text").alias("text_key"), "text", identifiers(F.col("text")).alias("direct"))
    telling = keep(revealing_terms(texts))
    held = texts.select("text_key", _words()).where(_filter(telling, "term"))
    terms = held.join(telling, "term").groupBy(F.col("text_key").alias("terms_of")).agg(F.collect_set("term").alias("revealing"))
    own = [name + "_" * max(map(len, docs.columns)) for name in terms.columns]  # longer than any column of docs
    terms = terms.toDF(*own)
    joined = docs.drop("spans").join(terms, F.xxhash64("text") == F.col(own[0]), "left").withColumn("spans", F.coalesce(identifiers(F.col("text")), F.array().cast(SPANS)))
    found = _matches(_blanked(F.col("text"), F.col("spans")), _WORD, "term", F.col(own[1]))
    return joined.withColumn("spans", F.when(F.col(own[1]).isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", found)))).drop(*own)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sanitize(docs: DataFrame) -> DataFrame:
    """The documents with every identifier and revealing term generalised to its kind, like ``[EMAIL]``.

    All columns stay; n_chars, where there is one, follows the new text.
    """
    text, rest = F.col("text"), 2**31 - 1

    def cut(state, span):
        kept = F.concat(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(span["start"] >= state["at"], F.array_append(state["out"], kept)).otherwise(state["out"]).alias("out"))

    clean = F.aggregate("spans", _no_pieces(), cut, lambda state: F.concat(F.array_join(state["out"], ""), F.substring(text, state["at"] + 1, F.lit(rest))))
    found = find_personal_data(docs).withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(text))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)

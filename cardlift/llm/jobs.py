"""Corpus jobs: each applies one operator to a whole table below a data folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlift.llm import decontamination, html_text, language_id, personal_data, piece_codec, repeats, set_join, simhash, sketches, source_divergence, token_files, url_filter, vector_codes
from cardlift.llm.storage import read_table
from cardlift.session import shared_dir


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bottom-k fingerprints of every document and of its edited text, with their likeness."""
    return sketches.fingerprint_edits(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint (hex) and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every document and the digest of what is left without repeated passages."""
    cut = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


# The fold of documents, by a checksum of doc_id, that language models never learn from.
FOLDS, HELD_OUT_FOLD = 4, 2


def held_out(doc_id) -> Column:
    """Whether a document belongs to the held-out fold; documents without an id do not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def learn_languages(docs: DataFrame) -> language_id.CodeLengths:
    """Language models from all labelled documents outside the held-out fold."""
    return language_id.learn(docs.where(F.col("doc_id").isNotNull() & ~held_out("doc_id")))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    found = language_id.identify(docs.select("doc_id", "text"), learn_languages(docs))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


# Tokenizer files, looked up in the folder that TOKENIZER_DIR names.
PIECE_MODEL, WORD_TOKENIZER = "piece_bpe_32k.model", "word_bpe_49k.json"


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    coded = piece_codec.encode_documents(read_table(spark, data_dir, "documents"), piece_codec.model_path(PIECE_MODEL))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "agrees",
    )


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token sequences and read each document's place and checksum back."""
    folder = f"{shared_dir(spark)}/cardlift-tokens/{uuid.uuid4().hex}"
    written = token_files.write_documents(read_table(spark, data_dir, "documents"), piece_codec.model_path(WORD_TOKENIZER), folder)
    return token_files.read_documents(written)


URL_RULES = {"net/": url_filter.BLOCK, "example.net/en/": url_filter.ALLOW, "example.com/de/": url_filter.BLOCK, "org/fr/": url_filter.ALLOW}


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item."""
    return decontamination.contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = personal_data.KINDS[:4]
    counts = [(F.size("spans") - F.size(F.array_remove("spans.kind", k))).cast("long").alias(f"n_{k}") for k in kinds]
    direct = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(direct), 256).alias("base_sha256"), personal_data.listed(F.col("spans")).alias("spans"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    found = html_text.extract(pages, html_text.train(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def vector_codes_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code of every usable embedding with its error, the error of its label, and a digest of the codebooks."""
    found, codes = vector_codes.encode_vectors(read_table(spark, data_dir, "embeddings"))
    digits = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    digest = F.lit(codes.digest() if codes else None).cast("string")
    return vector_codes.with_label_errors(found).select("vec_id", digits.alias("code"), "error", "label_error", digest.alias("codebooks_sha256"))


def source_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sets the wording of each document source apart from the other sources of its language."""
    return source_divergence.divergence(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of shingles and group of alike shingle sets of every document."""
    return set_join.similar_groups(read_table(spark, data_dir, "documents"))

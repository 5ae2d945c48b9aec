"""Prepare the documents of a folder for language-model training, stage by stage.

    python corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes the documents that the one before kept and returns documents with
the same columns; the last returns token ids. Stages are written as Parquet in the
shared folder that spark.checkpoint.dir names, so a stage that fails can be run
again from its predecessor's files.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession

from cardlift.llm import decontamination, jobs, language_id, personal_data, piece_codec, simhash
from cardlift.llm.storage import read_table
from cardlift.session import shared_dir


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without text or letters."""
    return language_id.keep_identified(docs, jobs.learn_languages(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    return simhash.keep_first_of_groups(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.keep_uncontaminated(docs, read_table(spark, data_dir, "benchmark"))


def sanitize_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Generalise personal data and the terms that reveal it."""
    return personal_data.sanitize(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, with the text they decode to."""
    return piece_codec.encode_documents(docs, piece_codec.model_path(jobs.PIECE_MODEL))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", sanitize_personal_data),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``data_dir`` and return the last one's result."""
    folder = f"{shared_dir(spark)}/cardlift-corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("cardlift-corpus").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])

"""From raw documents to training sequences, stage by stage.

Each stage takes the documents that the one before it left and returns the
next ones; ``run`` writes every stage's result as Parquet under the session's
checkpoint folder and reads it back, so a lost executor repeats one stage at
most. The last stage returns vocabulary pieces instead of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patternlab import workspace
from patternlab.llm import language, mixing, near_copies, personal_data, pieces
from patternlab.llm.jobs import vocabulary_path


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the labelled languages."""
    return language.drop_unknown(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.mask(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents so that sources reach their target weights."""
    return mixing.mix_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn every text into vocabulary pieces."""
    return pieces.encode_documents(docs, vocabulary_path()).select("doc_id", "lang", "source", "pieces.ids")


STAGES = [
    ("language", known_languages),
    ("near copies", without_near_copies),
    ("personal data", without_personal_data),
    ("mix", mixed),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = workspace.write_table(stage(spark, docs, sf_dir), "corpus_" + name.replace(" ", "_"))
    return docs

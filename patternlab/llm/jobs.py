"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patternlab.llm import (
    curve_clusters,
    exact_copies,
    language,
    mixing,
    near_copies,
    near_vectors,
    nearest,
    perplexity,
    personal_data,
    pieces,
    token_counts,
    toxicity,
)

FOLDS = 5
VOCABULARY = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path() -> str:
    """The default vocabulary, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def held_out(key: str = "doc_id") -> Column:
    """A fixed fifth of the documents, never used to learn labels."""
    return F.crc32(F.col(key).cast("string")) % FOLDS == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = _table(spark, folder, "documents")
    found = language.identify(docs, docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.span_summary(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of sources by target weights takes of every document."""
    return mixing.mixed_sizes(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, and whether it is longer than a context window."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), vocabulary_path())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Links and classes of all documents that share most of their shingles."""
    return near_copies.near_copies(_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings of one label by cosine."""
    return near_vectors.near_vectors(_table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return nearest.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as vocabulary pieces, with its n best segmentations and whether it decodes to its text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pieces.checked_pieces(docs, vocabulary_path())


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of the good ones, and whether it is kept."""
    labels = _table(spark, folder, "labels")
    return perplexity.perplexities(_table(spark, folder, "documents"), labels.where((F.col("quality") == 1) & ~held_out()))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that aren't held out."""
    docs = _table(spark, folder, "documents")
    found = toxicity.toxicity(docs, _table(spark, folder, "labels").where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")


EQUAL_DOCUMENTS_SQL = """
    WITH plain AS (
        SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
    )
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
    FROM plain WINDOW same AS (PARTITION BY text)
"""


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of equal text, which of them stays, and the SHA-256 of every normalised text."""
    digest = F.sha2(exact_copies.normalised(F.col("text")), 256)
    docs = _table(spark, folder, "documents").select("doc_id", "text", digest.alias("text_sha256"))
    return exact_copies.exact_copies(docs, carry=["text_sha256"])


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster, with the inertia of the cluster and of all, and the digest of its centroid."""
    assigned, centroids = curve_clusters.cluster_vectors(_table(spark, folder, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    named = spark.createDataFrame(list(enumerate(digests)), "cluster int, centroid_sha256 string")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia")).first()[0] or 0
    by_cluster = inertia.join(named, "cluster").withColumn("inertia", F.lit(total).cast("long"))
    # One row for each centroid, so its size doesn't follow the data.
    return assigned.join(F.broadcast(by_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )

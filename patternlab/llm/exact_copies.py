"""Find documents of equal text, reading whole only the texts that may have a copy.

Texts are equal if they are identical once A-Z are in lower case. Groups are
refined step by step: texts of a length that no other text has are alone, then
those whose first ``PREFIX`` characters differ from all others of their length.
Only what is left is hashed whole, and texts of equal digest form a class.

Which groups have company is kept in a map of at most ``MAP_BITS`` bits that
every task gets, so texts are hashed where they are read and never shuffled.
Groups that share a bit cost needless hashing at worst; no copy is missed.

A null text counts as empty, and all empty texts are equal. Repeated rows of
one id count as documents of their own and share their fate. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patternlab import workspace

PREFIX = 200
MAP_BITS = 1 << 26


def normalised(text: Column) -> Column:
    """The text as it is compared: A-Z in lower case, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def _place(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(MAP_BITS)) + 1


def _shared(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The map of all groups of two or more rows with equal ``keys``."""
    groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return groups.groupBy(F.bitmap_bucket_number(_place(keys)).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(_place(keys))).alias("_bits")
    )


def _with_company(rows: DataFrame, shared: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """``rows`` with a column ``flag``: whether the map ``shared`` marks their ``keys``."""
    bit = F.bitmap_bit_position(_place(keys))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    marked = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    found = rows.join(F.broadcast(shared), F.bitmap_bucket_number(_place(keys)) == F.col("_bucket"), "left")
    return found.withColumn(flag, marked).drop("_bucket", "_bits")


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """``key, keep_id, group_size, kept`` for every document, and its columns ``carry``.

    Of equal texts the row with the largest id stays; ``keep_id`` names it.
    """
    length, start = F.octet_length(F.coalesce(text, F.lit(""))), F.xxhash64(normalised(F.substring(text, 1, PREFIX)))
    light = workspace.write_table(docs.select(length.alias("_length"), start.alias("_start")), "text_starts")
    by_length, by_start = ["_length"], ["_length", "_start"]
    left = _with_company(light, _shared(light, by_length), by_length, "_alike").where("_alike")
    suspects = workspace.write_table(_shared(left, by_start), "shared_starts")

    rows = docs.select(
        F.col(key).alias("_id"), F.col(text).alias("_text"), length.alias("_length"), start.alias("_start"),
        F.struct(F.lit(0).alias("_"), *carry).alias("_carry"),
    )
    digest = F.when(F.col("_alike"), F.unhex(F.sha2(normalised(F.col("_text")), 256)))
    hashed = workspace.write_table(
        _with_company(rows, suspects, by_start, "_alike").select("_id", "_carry", digest.alias("_digest")), "text_digests"
    )
    classes = hashed.where("_digest is not null").groupBy(F.col("_digest").alias("_class")).agg(
        F.max("_id").alias("_keep"), F.count(F.lit(1)).alias("_size")
    )
    classes = workspace.write_table(classes.where("_size > 1"), "copy_classes")

    def found(rows: DataFrame, keep: Column, size: Column) -> DataFrame:
        keep = F.coalesce(keep, "_id")
        return rows.select(
            F.col("_id").alias(key), keep.alias("keep_id"), F.coalesce(size, F.lit(1)).cast("long").alias("group_size"),
            (F.col("_id") == keep).alias("kept"), *[F.col("_carry")[c].alias(c) for c in carry],
        )

    # Lone texts stay out of the join, where their missing digests would meet in one task.
    joined = hashed.where("_digest is not null").join(classes, F.col("_digest") == F.col("_class"), "left")
    alone = hashed.where("_digest is null")
    return found(joined, F.col("_keep"), F.col("_size")).unionByName(found(alone, F.col("_id"), F.lit(1)))


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class, the one of the largest id."""
    dropped = exact_copies(docs, key, text).where("not kept").select(F.col(key).alias("_dropped"))
    return docs.join(dropped, F.col(key) == F.col("_dropped"), "left_anti")

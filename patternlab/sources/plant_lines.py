"""Parsing the plant list: ``name,code,code,...`` per line into baskets.

A basket keeps its fields exactly as written (no trimming, no case folding,
repeats and the empty field of a trailing comma kept); ``mining_items``
derives the item set used for mining, counting and clustering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_plant_lines(lines: DataFrame, id_col: str = "line_no", line_col: str = "line") -> DataFrame:
    """``basket_id, name, items``: one basket per line, items in file order."""
    parts = F.split(F.col(line_col), ",", -1)
    return lines.select(
        F.col(id_col).cast("bigint").alias("basket_id"),
        F.get(parts, 0).alias("name"),
        F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))).alias("items"),
    )


def mining_items(items: Column) -> Column:
    """The distinct non-empty fields of a basket, as written."""
    return F.array_distinct(F.filter(items, lambda x: x != F.lit("")))


def baskets_for_mining(baskets: DataFrame) -> DataFrame:
    """``basket_id, name, items`` with items reduced to their distinct non-empty values."""
    return baskets.select("basket_id", "name", mining_items(F.col("items")).alias("items"))


def plant_catalogue(lines: DataFrame, codes: DataFrame, line_col: str = "line") -> DataFrame:
    """``name, territories, unlisted, lines``: one row per plant name, whatever its case and outer blanks.

    ``codes`` (code, ordinal) lists the allowed territories and their order;
    other fields are kept apart. Lines without a name are left out. Codes are
    counted by plant before they are gathered, so a plant with very many lines
    stays small.
    """
    fields = F.transform(F.split(line_col, ","), lambda x: F.lower(F.btrim(x, F.lit(" \t\r\n"))))
    named = lines.select(fields.alias("_f")).select(F.get("_f", F.lit(0)).alias("name"), "_f").where("name <> ''")
    # The null stands for the line itself.
    held = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct(F.filter(F.slice("_f", 2, F.size("_f")), lambda x: x != "")))
    counted = named.select("name", F.explode(held).alias("code")).groupBy("name", "code").agg(F.count(F.lit(1)).alias("_n"))
    ordinal, code = F.col("ordinal"), F.col("code")
    return counted.join(codes.select("code", "ordinal"), "code", "left").groupBy("name").agg(
        F.transform(F.array_sort(F.collect_list(F.when(ordinal.isNotNull(), F.struct(ordinal, code)))), lambda x: x["code"]).alias("territories"),
        F.array_sort(F.collect_list(F.when(ordinal.isNull(), code))).alias("unlisted"),
        F.sum(F.when(code.isNull(), F.col("_n"))).alias("lines"),
    )


def read_plant_text(spark, path: str) -> DataFrame:
    """Read plant list text files, numbering lines by their position in the files.

    Numbers follow file path, then position within the file, and run from 0
    without gaps: every line is tagged with its file, split start and a
    per-split counter; a small table of split sizes gives each split its
    offset. The tagged lines are checkpointed first so that the numbers do not
    change if a task is recomputed.
    """
    from patternlab.functions.indexing import number_in_file_order

    text = spark.read.text(path).withColumnRenamed("value", "line")
    return number_in_file_order(text, "line_no")

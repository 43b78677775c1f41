"""Yearly exports of tree treatment records.

The record analytics need one typed table of all records. Exports arrive as
Parquet or as CSV with a header, double-quoted fields (park names hold commas)
and UTF-8 text (accents). Either way the columns are checked against the
declared schema before anything is written, so a renamed or retyped column
fails the load instead of silently turning into nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patternlab import workspace

TREATMENT_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("yr", T.IntegerType()),
        T.StructField("tree_id", T.LongType()),
        T.StructField("borough", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("park_name", T.StringType()),
        T.StructField("species", T.StringType()),
        T.StructField("dbh_cm", T.DoubleType()),
        T.StructField("treated_at", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)


# A quoted empty field ("") is an empty string and an unquoted empty field is
# null; the CSV reader reports both through one setting, so quoted empties are
# read as this marker and turned back into "".
_EMPTY_MARK = "\u0000"


class SchemaMismatch(ValueError):
    """An input's columns differ from the declared schema."""


def check_schema(df: DataFrame, schema: T.StructType = TREATMENT_SCHEMA) -> DataFrame:
    """Return ``df`` with the declared column order, or raise on a missing or retyped column."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[f.name for f in schema.fields])


def read_treatment_csv(
    spark: SparkSession, path: str, schema: T.StructType = TREATMENT_SCHEMA, line_breaks: bool = False
) -> DataFrame:
    """Read CSV exports with a header, quoting and UTF-8, checking the header names.

    Quoted empty fields read as empty strings and unquoted empty fields as
    null. The header must name exactly the declared columns; values that do not
    parse as their declared type fail the read (FAILFAST) rather than
    becoming nulls. With ``line_breaks`` quoted values may hold line breaks;
    each file is then read by one task, so exports should come in files of
    moderate size.
    """
    header = (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", line_breaks)
        .csv(path)
        .columns
    )
    want = [f.name for f in schema.fields]
    if header != want:
        missing = [c for c in want if c not in header]
        raise SchemaMismatch(f"header {header} does not match {want}; missing {missing}")
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("emptyValue", _EMPTY_MARK)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
        .option("enforceSchema", False)
        .option("multiLine", line_breaks)
        .csv(path)
    )
    return raw.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def load_treatment_records(records: DataFrame) -> DataFrame:
    """Check the records and write them as one table partitioned by ``yr``.

    Every row is kept as delivered: repeats, nulls, untrimmed text and
    impossible values stay, because the counts downstream include them.
    Returns the written table. The rebalance hint lets adaptive execution
    split a heavy year into several files instead of one oversized task.
    """
    checked = check_schema(records)
    return workspace.write_table(
        checked.hint("rebalance", "yr"), "treatment_records", partition_by=["yr"]
    )

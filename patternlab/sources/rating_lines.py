"""Parsing the raw rating feed, ``user::movie::rating::ts`` per line.

A line is valid when it splits on ``::`` into exactly four fields and, with
blanks (space, tab, CR, LF) trimmed around each field, the user, movie and
time are signed base-10 integers that fit a bigint and the rating is a plain
decimal number from 0.5 to 5. Everything else is quarantined unchanged; a bad
line never fails the job. Parsing is pure column expressions, so it stays in
generated code and needs no Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\r\n"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
MIN_RATING = 0.5
MAX_RATING = 5.0

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def _integer(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def with_parsed_rating(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed fields and a ``valid`` flag to every row of ``df``.

    The line is split once and each field trimmed once, in their own
    projections, so the checks below read columns instead of re-splitting.
    """
    split = df.withColumn("_p", F.split(F.col(line_col), "::", -1))
    fields = split.withColumns(
        {"_n": F.size("_p"), **{f"_f{i}": F.btrim(F.get(F.col("_p"), i), F.lit(BLANKS)) for i in range(4)}}
    ).drop("_p")
    typed = fields.withColumns(
        {
            "user_id": _integer(F.col("_f0")),
            "movie_id": _integer(F.col("_f1")),
            "rating": F.when(F.col("_f2").rlike(DECIMAL_PATTERN), F.col("_f2").try_cast("double")),
            "ts": _integer(F.col("_f3")),
        }
    ).drop("_f0", "_f1", "_f2", "_f3")
    valid = (
        F.col(line_col).isNotNull()
        & (F.col("_n") == 4)
        & F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("rating").between(MIN_RATING, MAX_RATING)
    )
    return typed.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("_n")


def split_rating_lines(feed: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Return (parsed rows, quarantined rows) of a feed.

    Parsed rows carry the four typed fields followed by the feed's other
    columns; quarantined rows are the input rows unchanged.
    """
    tagged = with_parsed_rating(feed, line_col)
    extra = [c for c in feed.columns if c != line_col]
    parsed = tagged.where("valid").select(*RATING_COLUMNS, *extra)
    bad = tagged.where(~F.col("valid")).select(*feed.columns)
    return parsed, bad


def read_rating_text(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Read ``::``-separated rating text files into (parsed, quarantined) rows."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return split_rating_lines(lines)

"""Report lines: result rows rendered as plain comma-joined text.

The report format joins values with ``,`` and no quoting, even when a value
holds a comma. Arrays print as ``['a', 'b']`` (``[]`` when empty), integers
in decimal, null as ``None``, booleans as ``True``/``False`` and doubles as
the shortest decimal that reads back to the same double, switching to an
exponent below 0.0001 or from 1e16 (``1e-05``, ``1e+16``).

Everything but doubles is a JVM expression. The JVM's own double-to-text
conversion is not always the shortest form, so doubles go through a small
Arrow-batched helper that uses Python's float ``repr``, which is defined as
exactly that shortest round-trip form.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXT = "None"


@F.pandas_udf(T.StringType())
def double_text(values: pd.Series) -> pd.Series:
    """Shortest round-trip decimal text of each double; null stays null."""
    return values.map(lambda v: None if pd.isna(v) else repr(float(v)))


def array_text(col: Column) -> Column:
    """``['a', 'b']`` for an array of strings; null elements print as None."""
    quoted = F.transform(col, lambda x: F.coalesce(F.concat(F.lit("'"), x.cast("string"), F.lit("'")), F.lit(NULL_TEXT)))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def value_text(col: Column, dtype: T.DataType) -> Column:
    """Report text of one value of type ``dtype``; null prints as None."""
    if isinstance(dtype, T.ArrayType):
        text = array_text(col)
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = double_text(col.cast("double"))
    elif isinstance(dtype, T.BooleanType):
        text = F.when(col, F.lit("True")).when(~col, F.lit("False"))
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(NULL_TEXT))


def line_text(df: DataFrame, columns: list[str] | None = None) -> Column:
    """The report line of a row: its column values joined by ``,``."""
    names = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.concat_ws(",", *[value_text(F.col(c), types[c]) for c in names])


def report_lines(df: DataFrame, order_cols: list, columns: list[str] | None = None,
                 bounded: bool = False) -> DataFrame:
    """``pos, line``: rows of ``df`` in the given order, numbered from 1.

    ``bounded`` marks small inputs (a top-n result), numbered by one window;
    other inputs are numbered where they sit, after a range partitioning on
    the order (see ``functions.indexing.number_rows``).
    """
    from pyspark.sql import Window

    from patternlab.functions.indexing import number_rows

    text = line_text(df, columns).alias("_line")
    if bounded:
        pos = F.row_number().over(Window.orderBy(*order_cols)).cast("int")
        return df.select(pos.alias("pos"), text.alias("line"))
    numbered = number_rows(df.select("*", text), order_cols, "pos")
    return numbered.select("pos", F.col("_line").alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``pos, line`` rows as a text folder, one line per row, in ``pos`` order.

    Range partitioning on ``pos`` keeps the files in order (part-00000 holds
    the first lines), so large reports are written in parallel.
    """
    (
        lines.repartitionByRange("pos")
        .sortWithinPartitions("pos")
        .select("line")
        .write.mode("errorifexists")
        .text(path)
    )

"""Seeded hashing that SQL engines can repeat exactly.

A seeded choice (train/test split, k-means seeds) must not depend on row
order, partitioning or the engine. Hashing the text ``seed:key:...`` with MD5
gives that: the same rows get the same answer everywhere, and the choice is a
plain column expression (no sampling job, no driver state).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_MODULUS = 10000


def seeded_md5(seed: int, *cols: Column | str) -> Column:
    """Lower-case hex MD5 of the UTF-8 text ``seed:c1:c2...`` (decimal numbers)."""
    parts = [F.lit(str(seed))] + [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in cols]
    return F.md5(F.concat_ws(":", *parts))


def seeded_bucket(seed: int, *cols: Column | str) -> Column:
    """First eight hex digits of the seeded MD5, as an unsigned integer, modulo 10000."""
    head = F.substring(seeded_md5(seed, *cols), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(SPLIT_MODULUS)).cast("int")


def seeded_fraction(seed: int, fraction: float, *cols: Column | str) -> Column:
    """True for about ``fraction`` of the keys, the same keys for the same seed."""
    return seeded_bucket(seed, *cols) < F.lit(int(round(fraction * SPLIT_MODULUS)))

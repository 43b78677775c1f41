"""Mix sources to target weights by repeating and sampling whole documents.

A source's repetition rate is its target words over its words. Each of its
documents is taken floor(rate) times, and once more if a seeded hash of its id
falls below the fraction of the rate. For every source the seed is the one, of
``SEEDS`` tried, whose draw comes nearest to the target, which matters for
sources of few or very unequal documents.

Only column expressions are used. Words and documents are summed before any
shuffle; the table of sources is numbered and levelled as a table.

Null or empty texts hold 0 words and take part with whatever their draw gives.
A null source is a source of its own, the last one. Repeated rows with one id
share their draw. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patternlab import workspace
from patternlab.functions.indexing import dense_sorted_index

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2.0
SEEDS = 16


def word_count(text: Column) -> Column:
    """Number of maximal runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _draw(key: Column, seed: Column | int) -> Column:
    """A number in [0, 1) fixed by key and seed."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.shiftrightunsigned(F.xxhash64(key.cast("string"), seed.cast("int")), 11) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``source, source_size, target`` from rows ``source, size``.

    The sources, in code point order with null last, weigh ``weights`` in turn.
    They split ``share`` times all words by weight, but none gets more than
    ``most`` times its own; what is above is split again among the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = dense_sorted_index(totals, "source", "position")
    named = totals.join(order, "source", "left")
    position = F.coalesce("position", F.lit(order.count()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (position % len(weights) + 1).cast("int"))
    sources = workspace.write_table(
        named.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * F.lit(most)).alias("cap")),
        "mix_sources",
    )
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, free = 0.0, None
    while True:
        full = F.col("cap") <= F.lit(level) * F.col("weight")
        capped, left = sources.agg(F.sum(F.when(full, F.col("cap"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not left or left == free:
            break
        free, level = left, (wanted - (capped or 0.0)) / left
    return sources.select("source", "source_size", F.least("cap", F.lit(level) * F.col("weight")).alias("target"))


def mixing_plan(sizes: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """``source, source_size, target, whole, fraction, seed`` for rows ``key, source, size``.

    ``sizes`` is read three times, so pass a stored table.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = source_targets(sizes, **options).withColumns(
        {"whole": F.floor(rate).cast("int"), "fraction": rate - F.floor(rate)}
    )
    drawn = _join_sources(sizes, targets).groupBy("source").agg(
        *[F.sum(F.when(_draw(F.col(key), s) < F.col("fraction"), F.col("size")).otherwise(0)).alias(f"s{s}") for s in range(SEEDS)]
    )
    missed = _join_sources(drawn, targets)
    nearest = F.least(*[
        F.struct(F.abs(F.col(f"s{s}") - F.col("fraction") * F.col("source_size")).alias("miss"), F.lit(s).alias("seed"))
        for s in range(SEEDS)
    ])
    return workspace.write_table(
        missed.select("source", "source_size", "target", "whole", "fraction", nearest["seed"].alias("seed")), "mix_plan"
    )


def _join_sources(rows: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.withColumnRenamed("source", "_source")
    return rows.join(plan, rows["source"].eqNullSafe(plan["_source"])).drop("_source")


def with_copies(rows: DataFrame, plan: DataFrame, key: str = "doc_id") -> DataFrame:
    """``rows`` with their source's plan and ``copies``, the times each document is taken."""
    extra = (_draw(F.col(key), F.col("seed")) < F.col("fraction")).cast("int")
    return _join_sources(rows, plan).withColumn("copies", F.col("whole") + extra)


def document_sizes(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """A stored table ``key, source, size`` with the words of each document."""
    return workspace.write_table(
        docs.select(F.col(key), F.col(source).alias("source"), word_count(F.col(text)).alias("size")), "mix_sizes"
    )


def mixed_sizes(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """Per document its words, its source's words and target, and the words the mix takes."""
    sizes = document_sizes(docs, key)
    return with_copies(sizes, mixing_plan(sizes, key, **options), key).select(
        key, "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def mix_documents(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with the columns of ``docs``."""
    plan = mixing_plan(document_sizes(docs, key), key, **options)
    rows = docs.select(key, "source", F.struct("*").alias("row"))
    taken = with_copies(rows, plan.select("source", "whole", "fraction", "seed"), key)
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")

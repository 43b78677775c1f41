"""Market-basket mining: frequent itemsets, association rules and interest.

Baskets are ``basket_id, items`` with distinct items. N counts every basket,
empty ones included. An itemset is frequent when at least ceil(s·N) baskets
hold all its items (s·N computed in double precision, as Spark ML does).

Itemsets are mined in two passes over parts of the baskets, each part one bit per
basket and frequent item. A set that is frequent in all baskets is frequent in at
least one part, so the first pass finds every candidate part by part, and the
second counts the candidates in all parts. Only the frequent single items (at most
the mean basket size over s) reach the driver. Everything after mining is DataFrame
joins over the itemset table, which is small and is reused by the rule and
interest queries. Item lists are sorted by code point on output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patternlab import workspace

PART = 250_000  # baskets; much smaller parts would find many candidates by chance


def basket_count(baskets: DataFrame) -> Column:
    """N as a scalar column."""
    return baskets.agg(F.count(F.lit(1))).scalar()


def _bits(items: list):
    """One row ``baskets, bits`` a task: for each item a row of bits that tells which baskets hold it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        baskets, parts = 0, []
        for batch in batches:
            lists = batch.column(0)
            place = pc.index_in(lists.flatten(), value_set=pa.array(items, lists.type.value_type))
            known = place.is_valid().to_numpy(zero_copy_only=False)
            basket = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            held = np.zeros((len(items), -(-len(lists) // 64) * 64), bool)
            held[place.drop_null().to_numpy(), basket[known]] = True
            parts.append(np.packbits(held, axis=1))
            baskets += len(lists)
        if baskets:
            yield pa.record_batch({"baskets": [baskets], "bits": [np.concatenate(parts, axis=1).tobytes()]})

    return run


def _rows(bits: bytes, items: int) -> np.ndarray:
    return np.frombuffer(bits, np.uint64).reshape(items, -1)


def _frequent(held: np.ndarray, places: np.ndarray, least: int, found: tuple = ()) -> Iterator[tuple]:
    """Every set that extends ``found`` by some of ``places`` and is in ``least`` baskets, depth first."""
    enough = np.bitwise_count(held).sum(axis=1) >= least
    held, places = held[enough], places[enough]
    for k, place in enumerate(places):
        yield (*found, int(place))
        if k + 1 < len(places):
            yield from _frequent(held[k + 1 :] & held[k], places[k + 1 :], least, (*found, int(place)))


def _candidates(items: int, need: int, n: int):
    """The sets that are as frequent in a part as ``need`` of ``n`` baskets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sets = list(_frequent(_rows(row["bits"], items), np.arange(items), -(-need * row["baskets"] // n)))
                yield pa.record_batch({"places": pa.array(sets, pa.list_(pa.int32()))})

    return run


def _counted(items: int):
    """``places, freq`` of the candidates in one part."""
    def run(part: pa.Table, candidates: pa.Table) -> pa.Table:
        held = _rows(part["bits"][0].as_py(), items)
        sets, freq, path = sorted(candidates["places"].to_pylist()), [], []
        for places in sets:  # a set comes right after the sets that it extends
            del path[len(places) - 1 :]
            path.append(path[-1] & held[places[-1]] if path else held[places[0]])
            freq.append(int(np.bitwise_count(path[-1]).sum()))
        return pa.table({"places": pa.array(sets, pa.list_(pa.int32())), "freq": pa.array(freq, pa.int64())})

    return run


def frequent_itemsets(baskets: DataFrame, min_support: float, partitions: int | None = None) -> DataFrame:
    """``items, freq`` for every non-empty frequent itemset, items sorted.

    The baskets are dealt into ``partitions`` parts, by default one for every 250,000.
    They are read three times, so parsed baskets should be stored first.
    """
    filled = baskets.where("items IS NOT NULL").select("items")
    n = filled.count()
    need = max(1, math.ceil(min_support * n))
    single = filled.select(F.explode("items").alias("item")).where("item IS NOT NULL").groupBy("item").agg(F.count(F.lit(1)).alias("freq"))
    # Rare items first: fewer sets start with them, so branches end early.
    items = [r.item for r in single.where(F.col("freq") >= need).orderBy("freq", "item").collect()]
    if not items:
        return single.where("false").select(F.array("item").alias("items"), "freq")
    parts = filled.repartition(partitions or -(-n // PART)).mapInArrow(_bits(items), "baskets long, bits binary")
    parts = workspace.write_table(parts.withColumn("part", F.spark_partition_id()), "basket_bits")
    found = parts.select("baskets", "bits").mapInArrow(_candidates(len(items), need, n), "places array<int>").distinct()
    asked = found.crossJoin(F.broadcast(parts.select(F.col("part").alias("in_part"))))
    counted = parts.groupBy("part").cogroup(asked.groupBy("in_part")).applyInArrow(_counted(len(items)), "places array<int>, freq long")
    sets = counted.groupBy("places").agg(F.sum("freq").alias("freq")).where(F.col("freq") >= need)
    names = F.array(*[F.lit(x) for x in items])
    return sets.select(F.array_sort(F.transform("places", lambda p: F.get(names, p))).alias("items"), "freq")


def with_support(itemsets: DataFrame, n: Column) -> DataFrame:
    return itemsets.withColumn("support", F.col("freq") / n)


def top_itemsets(itemsets: DataFrame, n: int) -> DataFrame:
    """Largest itemsets first, then most frequent, then items ascending; first n."""
    return itemsets.orderBy(F.size("items").desc(), F.col("freq").desc(), F.col("items").asc()).limit(n)


def rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """``antecedent, consequent, confidence, rule_freq`` from an itemset table.

    Each frequent itemset Z with at least two items gives, for every y in Z,
    the rule Z - {y} -> y; its confidence is freq(Z) / freq(Z - {y}). Every
    subset of a frequent set is frequent, so the antecedent's frequency is
    always found by an equi-join on the sorted item array.
    """
    sides = itemsets.where(F.size("items") >= 2).select(
        F.explode("items").alias("_y"), "items", F.col("freq").alias("rule_freq")
    )
    sides = sides.select(
        F.array_sort(F.array_except("items", F.array("_y"))).alias("antecedent"),
        F.array("_y").alias("consequent"),
        "rule_freq",
    )
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_af"))
    joined = sides.join(ante, "antecedent")
    out = joined.select(
        "antecedent", "consequent", (F.col("rule_freq") / F.col("_af")).alias("confidence"), "rule_freq"
    )
    return out.where(F.col("confidence") >= F.lit(min_confidence))


def missing_items(baskets: DataFrame, rule_table: DataFrame, itemsets: DataFrame) -> DataFrame:
    """``basket_id, item, confidence``: items that rules predict for a basket and that it lacks.

    Rules are filed under the rarest item of their antecedent, so a basket meets
    only those of its own items, and are then checked against the whole basket.
    The rules go to the baskets: their number depends on the support, not on the
    number of baskets.
    """
    sizes = itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("_item"), F.col("freq").alias("_freq"))
    filed = rule_table.select("antecedent", F.explode("antecedent").alias("_item")).distinct().join(sizes, "_item")
    filed = filed.groupBy("antecedent").agg(F.min_by("_item", F.struct("_freq", "_item")).alias("_item"))
    found = rule_table.groupBy("antecedent").agg(F.collect_list(F.struct(F.col("consequent")[0].alias("item"), "confidence")).alias("_found"))
    met = baskets.select("basket_id", "items", F.explode("items").alias("_item")).join(F.broadcast(filed.join(found, "antecedent")), "_item")
    met = met.where(F.size(F.array_except("antecedent", "items")) == 0)
    new = met.select("basket_id", F.explode(F.filter("_found", lambda x: ~F.array_contains("items", x["item"]))).alias("_new"))
    return new.groupBy("basket_id", F.col("_new.item").alias("item")).agg(F.max("_new.confidence").alias("confidence"))


def top_rules(rule_table: DataFrame, n: int) -> DataFrame:
    return rule_table.orderBy(
        F.size("antecedent").desc(), F.col("confidence").desc(), F.col("antecedent").asc(), F.col("consequent").asc()
    ).limit(n)


def rule_interest(rule_table: DataFrame, itemsets: DataFrame, n_baskets: Column) -> DataFrame:
    """Rules with ``items`` (the consequent), ``freq`` = freq({y}) and interest |confidence - freq / N|."""
    singles = itemsets.where(F.size("items") == 1).select(F.col("items").alias("consequent"), "freq")
    joined = rule_table.join(singles, "consequent")
    return joined.select(
        "antecedent",
        "consequent",
        "confidence",
        F.col("consequent").alias("items"),
        "freq",
        F.abs(F.col("confidence") - F.col("freq") / n_baskets).alias("interest"),
    )


def top_interest(interest: DataFrame, n: int) -> DataFrame:
    return interest.orderBy(
        F.size("antecedent").desc(), F.col("interest").desc(), F.col("antecedent").asc(), F.col("consequent").asc()
    ).limit(n)


def item_support(baskets: DataFrame) -> DataFrame:
    """``item, baskets, support`` for every item in some basket."""
    n = basket_count(baskets)
    counts = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
    return counts.withColumn("support", F.col("baskets") / n)


def rules_for_top_item(baskets: DataFrame, itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """All rules whose consequent is the most common item, strongest first.

    The most common item (ties to the smallest) is a one-value subquery; the
    rule's support is freq(antecedent + item) / N.
    """
    n = basket_count(baskets)
    support = item_support(baskets)
    top = support.orderBy(F.col("baskets").desc(), F.col("item").asc()).limit(1).select("item").scalar()
    r = rules(itemsets, min_confidence).where(F.col("consequent") == F.array(top))
    return r.select("antecedent", "confidence", (F.col("rule_freq") / n).alias("support")).orderBy(
        F.col("confidence").desc(), F.col("antecedent").asc()
    )


def hide_one(baskets: DataFrame, seed: int) -> DataFrame:
    """``baskets`` without one item each, which is in ``hidden``; those of fewer than two items keep it.

    The item is the one with the smallest MD5 of ``seed:basket_id:item``.
    """
    draws = F.transform("items", lambda x: F.struct(F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("basket_id").cast("string"), x)), x.alias("item")))
    hidden = F.when(F.size("items") > 1, F.array_min(draws)["item"]).alias("hidden")
    held = baskets.select("basket_id", "items", hidden)
    return held.withColumn("items", F.filter("items", lambda x: ~x.eqNullSafe(F.col("hidden"))))


def suggestion_quality(reduced: DataFrame, suggested: DataFrame, percents: list[int]) -> DataFrame:
    """``min_percent, judged, suggestions, hits, precision, recall``: how often suggestions find the hidden items.

    Each row counts the suggestions with at least that confidence, for baskets with a ``hidden`` item.
    """
    judged = reduced.where("hidden IS NOT NULL").select("basket_id", "hidden")
    sure = [F.col("confidence") >= p / 100 for p in percents]
    hit = F.col("item") == F.col("hidden")
    counts = [F.struct(F.lit(p).alias("min_percent"), F.count_if(s).alias("suggestions"), F.count_if(s & hit).alias("hits")) for p, s in zip(percents, sure)]
    found = suggested.join(judged, "basket_id").agg(F.array(*counts).alias("_rows")).select(F.inline("_rows"))
    found = found.withColumn("judged", judged.agg(F.count(F.lit(1))).scalar())
    return found.select(
        "min_percent", "judged", "suggestions", "hits",
        F.try_divide("hits", "suggestions").alias("precision"), F.try_divide("hits", "judged").alias("recall"),
    )

"""Jobs over the plant list: baskets of territory codes, itemsets and rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patternlab import workspace
from patternlab.functions import report_text
from patternlab.operators import baskets as bk
from patternlab.sources.plant_lines import baskets_for_mining, parse_plant_lines, plant_catalogue
from patternlab.sources.tables import read_table

SUPPORT = 0.1
CONFIDENCE = 0.3
TOP = 15


def plant_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """``basket_id, name, items`` with items exactly as written."""
    return parse_plant_lines(read_table(spark, folder, "plant_lines"))


def mining_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets with their distinct non-empty items, for mining and counting."""
    return baskets_for_mining(plant_baskets(spark, folder))


def _report(df: DataFrame, order_cols, job: str, columns=None) -> None:
    # Every basket report is a top-n result, so one window numbers it.
    lines = report_text.report_lines(df, order_cols, columns, bounded=True)
    report_text.write_lines(lines, workspace.fresh_dir(df.sparkSession, job))


def load_plant_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the plant list into baskets and write the basket table."""
    return workspace.write_table(plant_baskets(spark, folder), "plant_baskets")


def catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """One row per plant with all its allowed territories, unknown codes kept apart, written as a table."""
    plants = plant_catalogue(read_table(spark, folder, "plant_lines"), read_table(spark, folder, "territories"))
    return workspace.write_table(plants, "plant_catalogue")


CATALOGUE_SQL = """
WITH l AS (
  SELECT list_transform(string_split(line, ','), lambda x: lower(trim(x, ' ' || chr(9) || chr(13) || chr(10)))) AS p FROM plant_lines),
plants AS (SELECT p[1] AS name, count(*) AS lines FROM l WHERE p[1] <> '' GROUP BY 1),
held AS (SELECT DISTINCT name, code FROM (SELECT p[1] AS name, unnest(p[2:]) AS code FROM l) WHERE code <> '')
SELECT name, coalesce(list(code ORDER BY ordinal) FILTER (WHERE ordinal IS NOT NULL), []) AS territories,
       coalesce(list(code ORDER BY code) FILTER (WHERE ordinal IS NULL AND code IS NOT NULL), []) AS unlisted, any_value(lines) AS lines
FROM plants LEFT JOIN held USING (name) LEFT JOIN (SELECT code, ordinal FROM territories) USING (code) GROUP BY name
"""


def basket_head(spark: SparkSession, folder: str, n: int = 11) -> DataFrame:
    """The first n baskets by id, also written as 'id,name,[items]' lines."""
    out = plant_baskets(spark, folder).orderBy("basket_id").limit(n)
    _report(out, ["basket_id"], "basket_head")
    return out


def _stored_baskets(spark, folder):
    # Mining reads the baskets several times; written once, the lines are parsed once.
    return workspace.write_table(mining_baskets(spark, folder), "mining_baskets")


def _itemsets(spark, folder, support):
    # Rules and reports read the itemsets several times; written once, they are mined once.
    baskets = _stored_baskets(spark, folder)
    return baskets, workspace.write_table(bk.frequent_itemsets(baskets, support), "mined_itemsets")


def frequent_itemsets(spark: SparkSession, folder: str, s: float = SUPPORT, n: int = TOP) -> DataFrame:
    """Top n frequent territory sets by size, then frequency; also written as '[items],freq' lines."""
    _, sets = _itemsets(spark, folder, s)
    out = bk.top_itemsets(sets, n)
    _report(out, [F.size("items").desc(), F.col("freq").desc(), F.col("items").asc()], "frequent_itemsets")
    return out


def all_itemsets(spark: SparkSession, folder: str, s: float = 0.02) -> DataFrame:
    """Every frequent territory set at a low support, with support, written as a reusable table."""
    baskets = _stored_baskets(spark, folder)
    sets = bk.frequent_itemsets(baskets, s)
    return workspace.write_table(bk.with_support(sets, bk.basket_count(baskets)), "plant_itemsets")


def association_rules(spark: SparkSession, folder: str, s: float = SUPPORT, c: float = CONFIDENCE,
                      n: int = TOP) -> DataFrame:
    """Top n rules by antecedent size, then confidence; also written as report lines."""
    _, sets = _itemsets(spark, folder, s)
    out = bk.top_rules(bk.rules(sets, c), n).select("antecedent", "consequent", "confidence")
    _report(out, [F.size("antecedent").desc(), F.col("confidence").desc(), F.col("antecedent").asc(),
                  F.col("consequent").asc()], "association_rules")
    return out


def _interest(spark, folder, s, c, n):
    baskets, sets = _itemsets(spark, folder, s)
    return bk.top_interest(bk.rule_interest(bk.rules(sets, c), sets, bk.basket_count(baskets)), n)


def _interest_order():
    return [F.size("antecedent").desc(), F.col("interest").desc(), F.col("antecedent").asc(),
            F.col("consequent").asc()]


def rule_interest(spark: SparkSession, folder: str, s: float = SUPPORT, c: float = CONFIDENCE,
                  n: int = TOP) -> DataFrame:
    """Top n rules by antecedent size, then interest; also written as report lines."""
    out = _interest(spark, folder, s, c, n)
    _report(out, _interest_order(), "rule_interest")
    return out


def territory_suggestions(spark: SparkSession, folder: str, s: float = SUPPORT, c: float = CONFIDENCE) -> DataFrame:
    """Territories where a plant probably grows but isn't listed, with the confidence of the best rule that says so."""
    baskets, sets = _itemsets(spark, folder, s)
    return bk.missing_items(baskets, workspace.write_table(bk.rules(sets, c), "plant_rules"), sets)


def suggestion_quality(spark: SparkSession, folder: str, s: float = SUPPORT, c: float = CONFIDENCE, seed: int = 123) -> DataFrame:
    """How often the suggestions find a territory hidden from each plant, by their least confidence.

    It tells from which confidence ``territory_suggestions`` can be trusted.
    """
    reduced = workspace.write_table(bk.hide_one(mining_baskets(spark, folder), seed), "reduced_baskets")
    sets = workspace.write_table(bk.frequent_itemsets(reduced, s), "mined_itemsets")
    suggested = bk.missing_items(reduced, workspace.write_table(bk.rules(sets, c), "plant_rules"), sets)
    return bk.suggestion_quality(reduced, suggested, list(range(30, 100, 10)))


def report_lines(spark: SparkSession, folder: str, s: float = SUPPORT, c: float = CONFIDENCE,
                 n: int = TOP) -> DataFrame:
    """The rule interest report as ``pos, line`` rows, written as a text folder in order."""
    lines = report_text.report_lines(_interest(spark, folder, s, c, n), _interest_order(), bounded=True)
    report_text.write_lines(lines, workspace.fresh_dir(spark, "report_lines"))
    return lines


def state_support(spark: SparkSession, folder: str) -> DataFrame:
    """Plants per territory code (and per dirty variant), with support."""
    return bk.item_support(mining_baskets(spark, folder))


def rules_for_state(spark: SparkSession, folder: str, s: float = SUPPORT, c: float = CONFIDENCE) -> DataFrame:
    """Every rule whose consequent is the most common territory, strongest first."""
    baskets, sets = _itemsets(spark, folder, s)
    return bk.rules_for_top_item(baskets, sets, c)


def approx_itemsets(spark: SparkSession, folder: str, s: float = 0.1) -> DataFrame:
    """Frequent territory sets with their frequency as an estimate.

    Parallel mining of all baskets holds at any size, so the error is zero.
    """
    sets = bk.frequent_itemsets(_stored_baskets(spark, folder), s)
    return sets.select("items", F.col("freq").cast("double").alias("freq_est"))


# SQL that states the same results (DuckDB dialect). The itemset recursion
# grows sets one item at a time, keeping only frequent ones (every subset of
# a frequent set is frequent).
BASKETS_SQL = """
WITH b AS (
  SELECT line_no AS basket_id,
         list_distinct(list_filter(string_split(line, ',')[2:], lambda x: x <> '')) AS items
  FROM plant_lines),
n AS (SELECT count(*) AS n FROM b),
bi AS (SELECT basket_id, unnest(items) AS item FROM b)
"""


def itemsets_sql(s: float) -> str:
    """Frequent itemsets by level-wise growth in a recursive CTE over (itemset, basket) holders."""
    return f"""
WITH RECURSIVE b AS (
  SELECT line_no AS basket_id,
         list_distinct(list_filter(string_split(line, ',')[2:], lambda x: x <> '')) AS items
  FROM plant_lines),
n AS (SELECT count(*) AS n FROM b),
thr AS (SELECT ceil(CAST({s!r} AS DOUBLE) * n) AS t FROM n),
bi AS (SELECT basket_id, unnest(items) AS item FROM b),
held(items, basket_id) AS (
  SELECT [item], basket_id FROM bi
  WHERE item IN (SELECT item FROM bi GROUP BY item HAVING count(*) >= (SELECT t FROM thr))
  UNION ALL
  SELECT items, basket_id FROM (
    SELECT list_append(h.items, bi.item) AS items, h.basket_id,
           count(*) OVER (PARTITION BY list_append(h.items, bi.item)) AS c
    FROM held h JOIN bi ON bi.basket_id = h.basket_id AND bi.item > h.items[len(h.items)])
  WHERE c >= (SELECT t FROM thr)
),
sets AS (SELECT items, count(*) AS freq FROM held GROUP BY items)
"""


FREQUENT_ITEMSETS_SQL = itemsets_sql(0.1) + """
SELECT items, freq FROM sets ORDER BY len(items) DESC, freq DESC, items LIMIT 15
"""

ALL_ITEMSETS_SQL = itemsets_sql(0.02) + """
SELECT items, freq, freq / (SELECT n FROM n) AS support FROM sets
"""

_RULES_SQL = """,
rules AS (
  SELECT list_sort(list_filter(z.items, lambda x: x <> y.item)) AS antecedent, [y.item] AS consequent,
         z.freq AS zf
  FROM sets z, (SELECT DISTINCT unnest(items) AS item FROM sets) y
  WHERE len(z.items) >= 2 AND list_contains(z.items, y.item)),
scored AS (
  SELECT r.antecedent, r.consequent, r.zf / a.freq AS confidence, r.zf
  FROM rules r JOIN sets a ON a.items = r.antecedent
  WHERE r.zf / a.freq >= 0.3)
"""

ASSOCIATION_RULES_SQL = itemsets_sql(0.1) + _RULES_SQL + """
SELECT antecedent, consequent, confidence FROM scored
ORDER BY len(antecedent) DESC, confidence DESC, antecedent, consequent LIMIT 15
"""

RULE_INTEREST_SQL = itemsets_sql(0.1) + _RULES_SQL + """
SELECT s.antecedent, s.consequent, s.confidence, s.consequent AS items, o.freq,
       abs(s.confidence - o.freq / (SELECT n FROM n)) AS interest
FROM scored s JOIN sets o ON o.items = s.consequent
ORDER BY len(s.antecedent) DESC, interest DESC, s.antecedent, s.consequent LIMIT 15
"""

TERRITORY_SUGGESTIONS_SQL = itemsets_sql(0.1) + _RULES_SQL + """,
filled AS (SELECT basket_id, list(item) AS items FROM bi GROUP BY basket_id)
SELECT h.basket_id, s.consequent[1] AS item, max(s.confidence) AS confidence
FROM filled h JOIN scored s ON list_has_all(h.items, s.antecedent) AND NOT list_has_all(h.items, s.consequent)
GROUP BY ALL
"""

RULES_FOR_STATE_SQL = itemsets_sql(0.1) + _RULES_SQL + """,
top AS (SELECT item FROM bi GROUP BY item ORDER BY count(*) DESC, item LIMIT 1)
SELECT antecedent, confidence, zf / (SELECT n FROM n) AS support FROM scored
WHERE consequent = [(SELECT item FROM top)]
ORDER BY confidence DESC, antecedent
"""

STATE_SUPPORT_SQL = BASKETS_SQL + """
SELECT item, count(*) AS baskets, count(*) / (SELECT n FROM n) AS support FROM bi GROUP BY item
"""

BASKET_HEAD_SQL = """
SELECT line_no AS basket_id, string_split(line, ',')[1] AS name, string_split(line, ',')[2:] AS items
FROM plant_lines ORDER BY line_no LIMIT 11
"""

LOAD_PLANT_LINES_SQL = """
SELECT line_no AS basket_id, string_split(line, ',')[1] AS name, string_split(line, ',')[2:] AS items
FROM plant_lines
"""

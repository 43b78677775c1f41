import math

import pytest
from pyspark.sql import functions as F

from patternlab import workspace
from patternlab.functions import report_text
from patternlab.operators import baskets as bk
from patternlab.plans import baskets as bp
from patternlab.sources.plant_lines import baskets_for_mining, parse_plant_lines
from tests.oracle import assert_same_rows, rows_of


@pytest.mark.parametrize(
    "job, sql, ordered",
    [
        (bp.frequent_itemsets, bp.FREQUENT_ITEMSETS_SQL, True),
        (bp.all_itemsets, bp.ALL_ITEMSETS_SQL, False),
        (bp.association_rules, bp.ASSOCIATION_RULES_SQL, True),
        (bp.rule_interest, bp.RULE_INTEREST_SQL, True),
        (bp.rules_for_state, bp.RULES_FOR_STATE_SQL, True),
        (bp.territory_suggestions, bp.TERRITORY_SUGGESTIONS_SQL, False),
        (bp.state_support, bp.STATE_SUPPORT_SQL, False),
        (bp.basket_head, bp.BASKET_HEAD_SQL, True),
        (bp.load_plant_lines, bp.LOAD_PLANT_LINES_SQL, False),
    ],
)
def test_matches_sql(spark, sf, job, sql, ordered):
    assert_same_rows(job(spark, sf), sf, sql, ordered=ordered)


def test_odd_tables_match_sql(spark, data_root):
    odd = f"{data_root}/odd"
    for job, sql in [(bp.state_support, bp.STATE_SUPPORT_SQL), (bp.load_plant_lines, bp.LOAD_PLANT_LINES_SQL),
                     (bp.rule_interest, bp.RULE_INTEREST_SQL)]:
        assert_same_rows(job(spark, odd), odd, sql, ordered=job is bp.rule_interest)


# Made-up plant lines: name, then items.
LINES = ["p,a,b,c", "q,b,a", "r,a,c", "s,d", "t"]


def _hand(spark):
    lines = spark.createDataFrame(list(enumerate(LINES)), "line_no long, line string")
    return baskets_for_mining(parse_plant_lines(lines))


def test_hand_worked_itemsets_and_rules(spark):
    baskets = _hand(spark)
    sets = bk.frequent_itemsets(baskets, 0.4)
    assert sorted(rows_of(sets)) == [(("a",), 3), (("a", "b"), 2), (("a", "c"), 2), (("b",), 2), (("c",), 2)]
    rules = {(r.antecedent[0], r.consequent[0]): r.confidence for r in bk.rules(sets, 0.6).collect()}
    assert rules == {("b", "a"): 1.0, ("c", "a"): 1.0, ("a", "b"): 2 / 3, ("a", "c"): 2 / 3}
    inter = {(r.antecedent[0], r.consequent[0]): r.interest
             for r in bk.rule_interest(bk.rules(sets, 0.6), sets, bk.basket_count(baskets)).collect()}
    assert math.isclose(inter[("b", "a")], 2 / 5) and math.isclose(inter[("a", "b")], 4 / 15)


def test_itemsets_of_several_parts_are_those_of_all_baskets(spark):
    rows = [(i, ["a", "b", "c"][: i % 4] + ["d"] * (i % 3 == 0)) for i in range(1200)]
    baskets = spark.createDataFrame(rows, "basket_id long, items array<string>")
    whole, parts = (sorted(rows_of(bk.frequent_itemsets(baskets, 0.2, n))) for n in (None, 5))
    held = [set(items) for _, items in rows]
    expected = {s: sum(set(s) <= h for h in held) for s in ["a", "b", "c", "d", "ab", "ac", "ad", "bc", "bd", "cd", "abc", "abd", "acd", "bcd", "abcd"]}
    assert whole == parts == sorted((tuple(s), n) for s, n in expected.items() if n >= 240)


def test_mining_keeps_baskets_in_few_rows(spark):
    baskets = spark.range(50_000).selectExpr("id AS basket_id", "array('a', concat('b', id % 2)) AS items")
    before = set(workspace.list_units(spark, f"{workspace.checkpoint_root(spark)}/patternlab/basket_bits", "run="))
    assert sorted(rows_of(bk.frequent_itemsets(baskets, 0.3))) == [
        (("a",), 50_000), (("a", "b0"), 25_000), (("a", "b1"), 25_000), (("b0",), 25_000), (("b1",), 25_000)]
    root = f"{workspace.checkpoint_root(spark)}/patternlab/basket_bits"
    (run,) = set(workspace.list_units(spark, root, "run=")) - before
    assert spark.read.parquet(f"{root}/{run}").count() == 1


def test_suggestions_send_rules_and_not_baskets_to_every_task(spark, capsys):
    baskets = spark.range(1000).selectExpr("id AS basket_id", "array('a', 'b') AS items")
    rules = spark.createDataFrame([(["a"], ["c"], 0.5)], "antecedent array<string>, consequent array<string>, confidence double")
    itemsets = spark.createDataFrame([(["a"], 9)], "items array<string>, freq long")
    bk.missing_items(baskets, rules, itemsets).explain("extended")
    assert "strategy=broadcast" in capsys.readouterr().out


def test_parse_keeps_fields_as_written(spark):
    # Made-up plant lines with a repeated code, a trailing comma, blanks and case variants.
    lines = spark.createDataFrame([(0, "x y,ab,ab,"), (1, "z"), (2, "w, ab,AB")], "line_no long, line string")
    parsed = rows_of(parse_plant_lines(lines).orderBy("basket_id"))
    assert parsed == [(0, "x y", ("ab", "ab", "")), (1, "z", ()), (2, "w", (" ab", "AB"))]
    mined = rows_of(baskets_for_mining(parse_plant_lines(lines)).orderBy("basket_id").select("items"))
    assert mined == [(("ab",),), ((),), ((" ab", "AB"),)]


def test_threshold_is_ceil_in_double(spark):
    # s = 0.07 over 100 baskets: s*N = 7.000000000000001, so a count of 7 is not frequent.
    rows = [(i, "n,x" if i < 7 else "n,y" if i < 15 else "n") for i in range(100)]
    baskets = baskets_for_mining(parse_plant_lines(spark.createDataFrame(rows, "line_no long, line string")))
    sets = {r.items[0] for r in bk.frequent_itemsets(baskets, 0.07).collect()}
    assert sets == {"y"}


def test_subsets_of_frequent_sets_are_frequent(spark, sf):
    sets = {tuple(r.items): r.freq for r in bp.all_itemsets(spark, sf).collect()}
    from itertools import combinations
    for items, freq in sets.items():
        for k in range(1, len(items)):
            for sub in combinations(items, k):
                assert sets[sub] >= freq


def test_approx_itemsets_bounds(spark, sf):
    approx = {tuple(r.items): r.freq_est for r in bp.approx_itemsets(spark, sf).collect()}
    baskets = bp.mining_baskets(spark, sf)
    n = baskets.count()
    exact = {tuple(r.items): r.freq for r in bk.frequent_itemsets(baskets, 0.09).collect()}
    for items, f in exact.items():
        if f >= 0.11 * n:
            assert items in approx
    for items, est in approx.items():
        assert exact.get(items, 0) >= 0.09 * n
        assert abs(est - exact[items]) <= 0.01 * n


def test_report_lines_format(spark):
    df = spark.createDataFrame(
        [(["a", "b"], [], 1e-05, 3, None, "x, y", 0.98603, 1e16, True)],
        "a array<string>, e array<string>, d double, i long, s string, t string, c double, big double, f boolean",
    )
    line = report_text.report_lines(df, ["i"]).collect()[0]
    assert line.pos == 1
    assert line.line == "['a', 'b'],[],1e-05,3,None,x, y,0.98603,1e+16,True"


def test_report_lines_job_and_text_folder(spark, sf, scratch_dir):
    lines = bp.report_lines(spark, sf)
    rows = lines.orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    interest = bp.rule_interest(spark, sf).collect()
    assert len(rows) == len(interest)
    first = interest[0]
    assert rows[0].line.startswith(str(list(first.antecedent)) + "," + str(list(first.consequent)) + ",")
    report_text.write_lines(lines, f"{scratch_dir}/out")
    written = spark.read.text(f"{scratch_dir}/out").collect()
    assert [r.value for r in written] == [r.line for r in rows]


def test_unbounded_report_numbering_matches_window(spark, sf):
    from patternlab.plans import treatments as tp

    counts = tp.park_counts_by_year(spark, sf)
    order = [F.col("records").desc(), F.col("park_name").asc(), F.col("yr").asc()]
    spread = report_text.report_lines(counts, order)
    single = report_text.report_lines(counts, order, bounded=True)
    assert sorted(rows_of(spread)) == sorted(rows_of(single))
    assert [r.pos for r in spread.orderBy("pos").collect()] == list(range(1, counts.count() + 1))


def test_missing_items_need_a_whole_antecedent(spark):
    baskets = spark.createDataFrame([(1, ["a", "b"]), (2, ["a"]), (3, ["a", "b", "c"]), (4, []), (5, ["x"])], "basket_id long, items array<string>")
    rules = spark.createDataFrame(
        [(["a", "b"], ["c"], 0.5), (["a"], ["c"], 0.4), (["a"], ["b"], 0.9), (["b"], ["a"], 1.0)],
        "antecedent array<string>, consequent array<string>, confidence double",
    )
    itemsets = spark.createDataFrame([(["a"], 9), (["b"], 5), (["c"], 3), (["a", "b"], 4)], "items array<string>, freq long")
    found = sorted(map(tuple, bk.missing_items(baskets, rules, itemsets).collect()))
    assert found == [(1, "c", 0.5), (2, "b", 0.9), (2, "c", 0.4)]

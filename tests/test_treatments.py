import pytest
from pyspark.sql import functions as F

from patternlab.operators import categories as cat
from patternlab.plans import treatments as tp
from tests.oracle import assert_same_rows, rows_of


@pytest.mark.parametrize(
    "job, sql, ordered",
    [
        (tp.record_count, tp.RECORD_COUNT_SQL, False),
        (tp.park_count, tp.PARK_COUNT_SQL, False),
        (tp.distinct_parks, tp.DISTINCT_PARKS_SQL, True),
        (tp.park_counts, tp.PARK_COUNTS_SQL, True),
        (tp.top_parks, tp.TOP_PARKS_SQL, True),
        (tp.common_parks, tp.COMMON_PARKS_SQL, True),
        (tp.park_counts_by_year, tp.PARK_COUNTS_BY_YEAR_SQL, False),
        (tp.top_parks_by_year, tp.TOP_PARKS_BY_YEAR_SQL, False),
        (tp.common_parks_by_year, tp.COMMON_PARKS_BY_YEAR_SQL, False),
        (tp.new_parks_by_year, tp.NEW_PARKS_BY_YEAR_SQL, False),
        (tp.species_counts, tp.SPECIES_COUNTS_SQL, True),
    ],
)
def test_matches_sql(spark, sf, job, sql, ordered):
    assert_same_rows(job(spark, sf), sf, sql, ordered=ordered)


def test_odd_tables_match_sql(spark, data_root):
    odd = f"{data_root}/odd"
    for job, sql in [(tp.park_counts_by_year, tp.PARK_COUNTS_BY_YEAR_SQL),
                     (tp.new_parks_by_year, tp.NEW_PARKS_BY_YEAR_SQL),
                     (tp.common_parks, tp.COMMON_PARKS_SQL)]:
        assert_same_rows(job(spark, odd), odd, sql)


def _hand_records(spark):
    # Made-up park names with a comma, accents, case variants, a blank-only name, "" and null.
    a = ["Elm, North", "Elm, North", "Zinc", "Zinc", "ash", "Étang", "", None, " "]
    b = ["Zinc", "Zinc", "Ash", "Étang", "", None]
    rows = [(2016, v) for v in a] + [(2015, v) for v in b]
    return spark.createDataFrame(rows, "yr int, park_name string")


def test_hand_worked_categories(spark):
    df = _hand_records(spark)
    y16 = df.where("yr = 2016")
    assert [r[0] for r in cat.distinct_categories(y16, "park_name").collect()] == [" ", "Elm, North", "Zinc", "ash", "Étang"]
    assert rows_of(cat.category_counts(y16, "park_name")) == [(" ", 1), ("Elm, North", 2), ("Zinc", 2), ("ash", 1), ("Étang", 1)]
    assert rows_of(cat.top_categories(y16, "park_name", 3)) == [("Elm, North", 2), ("Zinc", 2), (" ", 1)]
    assert rows_of(cat.categorized_counts(df, "park_name").orderBy("yr")) == [(2015, 4), (2016, 7)]
    common = [r[0] for r in cat.common_categories(df, "park_name", "yr", 2016, 2015).collect()]
    assert common == ["Zinc", "Étang"]
    assert common == [r[0] for r in cat.common_categories(df, "park_name", "yr", 2015, 2016).collect()]


def test_new_and_common_partition_each_year(spark):
    df = _hand_records(spark)
    shared = {tuple(r) for r in cat.categories_shared_with_previous(df, "park_name").collect()}
    new = {tuple(r) for r in cat.categories_new_since_previous(df, "park_name").collect()}
    assert shared == {(2016, "Zinc"), (2016, "Étang")}
    assert new == {(2016, " "), (2016, "Elm, North"), (2016, "ash")}
    assert not shared & new


def test_top_by_year_equals_single_year(spark, sf):
    by_year = tp.top_parks_by_year(spark, sf).where("yr = 2016").orderBy("rank").select("park_name", "records")
    assert rows_of(by_year) == rows_of(tp.top_parks(spark, sf))


def test_approx_distinct_within_five_percent(spark, sf):
    est = {r.yr: r.parks_est for r in tp.approx_distinct_parks(spark, sf).collect()}
    exact = {r.yr: r.n for r in spark.read.parquet(f"{sf}/tree_treatments.parquet")
             .where("park_name IS NOT NULL AND park_name <> ''")
             .groupBy("yr").agg(F.countDistinct("park_name").alias("n")).collect()}
    for yr, v in est.items():
        assert abs(v - exact.get(yr, 0)) <= 0.05 * exact.get(yr, 0)


def test_load_keeps_every_row_and_checks_schema(spark, sf):
    from patternlab.sources.treatments import SchemaMismatch, load_treatment_records

    src = spark.read.parquet(f"{sf}/tree_treatments.parquet")
    out = tp.load_records(spark, sf)
    assert out.schema == src.schema
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0
    with pytest.raises(SchemaMismatch):
        load_treatment_records(src.drop("species"))
    with pytest.raises(SchemaMismatch):
        load_treatment_records(src.withColumn("yr", F.col("yr").cast("string")))


def test_csv_export_round_trip(spark, sf, scratch_dir):
    from patternlab.plans.treatments import load_records
    from patternlab.sources.treatments import read_treatment_csv

    src = spark.read.parquet(f"{sf}/tree_treatments.parquet")
    path = f"{scratch_dir}/tree_treatments.csv"
    (src.write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))
    back = read_treatment_csv(spark, path)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    loaded = load_records(spark, scratch_dir, csv=True).select(*src.columns)
    assert loaded.exceptAll(src).count() == 0 and src.exceptAll(loaded).count() == 0


def test_csv_values_with_line_breaks(spark, scratch_dir):
    from patternlab.sources.treatments import TREATMENT_SCHEMA, read_treatment_csv

    parks = ['Parc "A",\nnord', " ", "a\r\nb", None, "é\n\n", "#x", '"']
    rows = [(k, 2016, 1, None, "x", park, "s", 1.5, None, None, None) for k, park in enumerate(parks)]
    path = f"{scratch_dir}/exports"
    text = spark.createDataFrame(rows, TREATMENT_SCHEMA).write.option("header", True).option("escape", '"')
    text.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    back = read_treatment_csv(spark, path, line_breaks=True)
    assert [r.park_name for r in back.orderBy("record_id").collect()] == parks


def test_tree_history(spark, sf, scratch_dir):
    assert_same_rows(tp.tree_history(spark, sf), sf, tp.TREE_HISTORY_SQL)
    rows = [(1, 2012, 7), (2, 2013, 7), (2, 2013, 7), (3, 2017, 7), (4, 2019, 8), (5, 2012, 9)]
    records = spark.createDataFrame(rows, "record_id long, yr int, tree_id long")
    records.write.parquet(f"{scratch_dir}/tree_treatments.parquet")
    found = sorted(map(tuple, tp.tree_history(spark, scratch_dir).collect()))
    assert found == [(7, 3, 3, 2012, 2017, 4), (8, 1, 1, 2019, 2019, 0), (9, 1, 1, 2012, 2012, 7)]

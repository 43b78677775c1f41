"""Tables that merge repeated and noisy records: parks, trees, ratings over time and plants."""

import pytest

from patternlab.operators import categories as cat
from patternlab.operators import ratings as rt
from patternlab.plans import baskets as bp
from patternlab.plans import ratings as rp
from patternlab.plans import streams as sp
from patternlab.plans import treatments as tp
from patternlab.sources.plant_lines import plant_catalogue
from tests.oracle import assert_same_rows, rows_of


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (tp.park_spellings, tp.PARK_SPELLINGS_SQL),
        (tp.tree_register, tp.TREE_REGISTER_SQL),
        (rp.history, rp.HISTORY_SQL),
        (bp.catalogue, bp.CATALOGUE_SQL),
    ],
)
def test_matches_sql(spark, data_root, tables, job, sql):
    folder = f"{data_root}/{tables}"
    assert_same_rows(job(spark, folder), folder, sql)


def test_the_most_used_spelling_is_preferred(spark):
    names = ["Elm", "elm ", "elm ", "Oak", "oak", "Étang", "etang", " ", "", None]  # made-up park names
    parks = spark.createDataFrame([(n,) for n in names], "park string")
    assert sorted(rows_of(cat.preferred_spellings(parks, "park"))) == [
        ("Elm", "elm ", 1, 3), ("Oak", "Oak", 1, 2), ("elm ", "elm ", 2, 3), ("etang", "etang", 1, 1), ("oak", "Oak", 1, 2),
        ("Étang", "Étang", 1, 1)]


def test_ratings_hold_until_the_next_one(spark, sf_small):
    rows = [(1, 1, 10, 3.0), (1, 1, 10, 4.0), (1, 1, 30, 2.0), (1, 1, 20, 4.0), (1, 1, 20, 4.0), (1, 2, 5, 1.0)]  # made-up
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, ts long, rating double")
    assert sorted(rows_of(rt.rating_periods(ratings)), key=repr) == [
        (1, 1, 10, 20, 4.0), (1, 1, 20, 30, 4.0), (1, 1, 30, None, 2.0), (1, 2, 5, None, 1.0)]
    last = rp.history(spark, sf_small).where("valid_to IS NULL").select("user_id", "movie_id", "rating", "ts")
    assert sorted(rows_of(last)) == sorted(rows_of(sp.ratings_latest_upsert(spark, sf_small)))


def test_lines_of_the_same_plant_are_merged(spark):
    lines = ["Acer ,QC,on,", "acer,\ton ,zz,zz", "tilia", ",qc", ""]  # made-up plant lines
    codes = spark.createDataFrame([("on", 2), ("qc", 1)], "code string, ordinal int")
    found = plant_catalogue(spark.createDataFrame([(x,) for x in lines], "line string"), codes)
    assert sorted(rows_of(found)) == [("acer", ("qc", "on"), ("zz",), 2), ("tilia", (), (), 1)]

"""Jobs over the yearly tree treatment exports (category = park name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patternlab import workspace
from patternlab.functions import report_text
from patternlab.operators import categories as cat
from patternlab.operators.nearest_places import nearest_places
from patternlab.sources.tables import read_table
from patternlab.sources.treatments import load_treatment_records, read_treatment_csv

PARK = "park_name"
YEAR = "yr"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tree_treatments")


def _write_report(df: DataFrame, order_cols, job: str, bounded: bool = False) -> None:
    lines = report_text.report_lines(df, order_cols, bounded=bounded)
    report_text.write_lines(lines, workspace.fresh_dir(df.sparkSession, job))


def load_records(spark: SparkSession, folder: str, csv: bool = False) -> DataFrame:
    """Check the yearly exports against the declared schema and write them as one table by year.

    With ``csv`` they are read from ``<folder>/tree_treatments.csv``, a file or a folder of files.
    """
    records = read_treatment_csv(spark, f"{folder.rstrip('/')}/tree_treatments.csv") if csv else _records(spark, folder)
    return load_treatment_records(records)


def record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Records per yearly export."""
    return cat.record_counts(_records(spark, folder), YEAR, "records")


RECORD_COUNT_SQL = "SELECT yr, count(*) AS records FROM tree_treatments GROUP BY yr"


def park_count(spark: SparkSession, folder: str) -> DataFrame:
    """Records per yearly export that name a park."""
    return cat.categorized_counts(_records(spark, folder), PARK, YEAR, "records_with_park")


PARK_COUNT_SQL = """
SELECT yr, count(*) FILTER (WHERE park_name IS NOT NULL AND park_name <> '') AS records_with_park
FROM tree_treatments GROUP BY yr
"""


def distinct_parks(spark: SparkSession, folder: str, year: int = 2016) -> DataFrame:
    """Distinct parks of one export in code-point order, also written as a one-name-per-line report."""
    records = _records(spark, folder).where(F.col(YEAR) == year)
    out = cat.distinct_categories(records, PARK)
    _write_report(out, [PARK], "distinct_parks")
    return out


DISTINCT_PARKS_SQL = """
SELECT DISTINCT park_name FROM tree_treatments
WHERE yr = 2016 AND park_name IS NOT NULL AND park_name <> ''
ORDER BY park_name
"""


def park_counts(spark: SparkSession, folder: str, year: int = 2016) -> DataFrame:
    """Records per park of one export, by park name, also written as 'name,count' lines."""
    records = _records(spark, folder).where(F.col(YEAR) == year)
    out = cat.category_counts(records, PARK, "records")
    _write_report(out, [PARK], "park_counts")
    return out


PARK_COUNTS_SQL = """
SELECT park_name, count(*) AS records FROM tree_treatments
WHERE yr = 2016 AND park_name IS NOT NULL AND park_name <> ''
GROUP BY park_name ORDER BY park_name
"""


def top_parks(spark: SparkSession, folder: str, year: int = 2016, n: int = 10) -> DataFrame:
    """The n parks with the most records in one export, also written as 'name,count' lines."""
    records = _records(spark, folder).where(F.col(YEAR) == year)
    out = cat.top_categories(records, PARK, n, "records")
    _write_report(out, [F.col("records").desc(), F.col(PARK).asc()], "top_parks", bounded=True)
    return out


TOP_PARKS_SQL = """
SELECT park_name, count(*) AS records FROM tree_treatments
WHERE yr = 2016 AND park_name IS NOT NULL AND park_name <> ''
GROUP BY park_name ORDER BY records DESC, park_name LIMIT 10
"""


def common_parks(spark: SparkSession, folder: str, first: int = 2016, second: int = 2015) -> DataFrame:
    """Parks with records in both of two exports, sorted, also written one per line."""
    out = cat.common_categories(_records(spark, folder), PARK, YEAR, first, second)
    _write_report(out, [PARK], "common_parks")
    return out


COMMON_PARKS_SQL = """
SELECT park_name FROM tree_treatments
WHERE yr = 2016 AND park_name IS NOT NULL AND park_name <> ''
INTERSECT
SELECT park_name FROM tree_treatments
WHERE yr = 2015 AND park_name IS NOT NULL AND park_name <> ''
ORDER BY park_name
"""


def park_counts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Records per (year, park) for every export, written as a table partitioned by year."""
    counts = cat.category_counts_by_group(_records(spark, folder), PARK, YEAR, "records")
    return workspace.write_table(
        counts.select(YEAR, PARK, "records").hint("rebalance", YEAR), "park_counts_by_year", partition_by=[YEAR]
    )


PARK_COUNTS_BY_YEAR_SQL = """
SELECT yr, park_name, count(*) AS records FROM tree_treatments
WHERE park_name IS NOT NULL AND park_name <> ''
GROUP BY yr, park_name
"""


def top_parks_by_year(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n parks with the most records in every export, ranked 1..n."""
    return cat.top_categories_by_group(_records(spark, folder), PARK, YEAR, n, "records")


TOP_PARKS_BY_YEAR_SQL = """
SELECT yr, CAST(rank AS INTEGER) AS rank, park_name, records FROM (
  SELECT yr, park_name, records,
         row_number() OVER (PARTITION BY yr ORDER BY records DESC, park_name) AS rank
  FROM (SELECT yr, park_name, count(*) AS records FROM tree_treatments
        WHERE park_name IS NOT NULL AND park_name <> '' GROUP BY yr, park_name))
WHERE rank <= 10
"""


def common_parks_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """For every export year, the parks also treated the year before."""
    return cat.categories_shared_with_previous(_records(spark, folder), PARK, YEAR)


COMMON_PARKS_BY_YEAR_SQL = """
WITH p AS (SELECT DISTINCT yr, park_name FROM tree_treatments
           WHERE park_name IS NOT NULL AND park_name <> '')
SELECT a.yr, a.park_name FROM p a JOIN p b ON a.park_name = b.park_name AND b.yr = a.yr - 1
"""


def new_parks_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """For every export year but the first, the parks treated that year and not the year before."""
    return cat.categories_new_since_previous(_records(spark, folder), PARK, YEAR)


NEW_PARKS_BY_YEAR_SQL = """
WITH p AS (SELECT DISTINCT yr, park_name FROM tree_treatments
           WHERE park_name IS NOT NULL AND park_name <> '')
SELECT a.yr, a.park_name FROM p a
WHERE a.yr > (SELECT min(yr) FROM tree_treatments)
  AND NOT EXISTS (SELECT 1 FROM p b WHERE b.park_name = a.park_name AND b.yr = a.yr - 1)
"""


def species_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records and distinct export years per species, largest first."""
    return cat.value_counts_with_groups(_records(spark, folder), "species", YEAR, "records", "years")


SPECIES_COUNTS_SQL = """
SELECT species, count(*) AS records, count(DISTINCT yr) AS years FROM tree_treatments
WHERE species IS NOT NULL AND species <> ''
GROUP BY species ORDER BY records DESC, species
"""


def approx_distinct_parks(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct parks per export (HyperLogLog++, within a few percent)."""
    return cat.approx_distinct_by_group(_records(spark, folder), PARK, YEAR, "parks_est")


def tree_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every tree's treatments by year and its longest time without one, to find neglected trees."""
    found = cat.presence_history(_records(spark, folder), "tree_id", YEAR, "record_id")
    return found.toDF("tree_id", "treatments", "years", "first_yr", "last_yr", "longest_gap")


TREE_HISTORY_SQL = """
WITH seen AS (SELECT DISTINCT tree_id, yr FROM tree_treatments),
gaps AS (
  SELECT tree_id, yr, coalesce(lead(yr) OVER (PARTITION BY tree_id ORDER BY yr), (SELECT max(yr) FROM tree_treatments)) - yr AS gap
  FROM seen),
records AS (SELECT tree_id, count(DISTINCT record_id) AS treatments FROM tree_treatments GROUP BY tree_id)
SELECT tree_id, any_value(treatments) AS treatments, count(*) AS years, min(yr) AS first_yr, max(yr) AS last_yr, max(gap) AS longest_gap
FROM gaps JOIN records USING (tree_id) GROUP BY tree_id
"""


def park_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """The preferred spelling of every spelling of a park name, so that counts of the same park can be merged."""
    return cat.preferred_spellings(_records(spark, folder), PARK).withColumnRenamed("all_records", "park_records")


PARK_SPELLINGS_SQL = """
WITH spellings AS (
  SELECT park_name, lower(trim(park_name, ' ')) AS park, count(*) AS records
  FROM tree_treatments WHERE trim(park_name, ' ') <> '' GROUP BY ALL)
SELECT park_name, first_value(park_name) OVER (PARTITION BY park ORDER BY records DESC, park_name) AS preferred,
       records, sum(records) OVER (PARTITION BY park) AS park_records
FROM spellings
"""

UNMEASURED_CM = 999  # entered where a trunk was not measured


def tree_register(spark: SparkSession, folder: str) -> DataFrame:
    """Every treated tree with the latest known value of each attribute, written as a table.

    Blank text, diameters that can't be and positions with one coordinate
    aren't known. Parks have their preferred spelling.
    """
    records = _records(spark, folder)
    text = {c: F.when(F.trim(c) != "", F.col(c)) for c in ("borough", "street", PARK, "species")}
    measured = (F.col("dbh_cm") > 0) & (F.col("dbh_cm") < UNMEASURED_CM)
    located = F.nanvl("latitude", F.lit(None)).isNotNull() & F.nanvl("longitude", F.lit(None)).isNotNull()
    known = {
        **text,
        "dbh_cm": F.when(measured, F.col("dbh_cm")),
        "position": F.when(located, F.struct("latitude", "longitude")),
        "last_yr": F.col(YEAR),
    }
    trees = cat.latest_known(records, "tree_id", [YEAR, "treated_at", "record_id"], known)
    spellings = cat.preferred_spellings(records, PARK).select(PARK, "preferred")
    register = trees.join(spellings, PARK, "left").select(
        "tree_id", "borough", "street", F.col("preferred").alias(PARK), "species", "dbh_cm", "position.*", "last_yr"
    )
    return workspace.write_table(register, "tree_register")


TREE_REGISTER_SQL = PARK_SPELLINGS_SQL.replace("SELECT park_name, first_value", ", preferred AS (SELECT park_name, first_value") + """),
r AS (SELECT *, {'yr': yr, 'at': coalesce(epoch_us(treated_at), -9000000000000000000), 'id': record_id} AS o FROM tree_treatments),
trees AS (
  SELECT tree_id, max(yr) AS last_yr,
    max({'o': o, 'v': borough}) FILTER (WHERE trim(borough, ' ') <> '') AS borough,
    max({'o': o, 'v': street}) FILTER (WHERE trim(street, ' ') <> '') AS street,
    max({'o': o, 'v': park_name}) FILTER (WHERE trim(park_name, ' ') <> '') AS park,
    max({'o': o, 'v': species}) FILTER (WHERE trim(species, ' ') <> '') AS species,
    max({'o': o, 'v': dbh_cm}) FILTER (WHERE dbh_cm > 0 AND dbh_cm < 999) AS dbh,
    max({'o': o, 'v': latitude, 'w': longitude}) FILTER (WHERE NOT isnan(latitude) AND NOT isnan(longitude)) AS place
  FROM r GROUP BY tree_id)
SELECT tree_id, borough.v, street.v, preferred, species.v, dbh.v, place.v, place.w, last_yr
FROM trees LEFT JOIN preferred ON park_name = park.v
"""


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """For every tree left out of the latest export, the nearest tree treated in it and the metres to it."""
    trees = tree_register(spark, folder).where("latitude IS NOT NULL").select("tree_id", "latitude", "longitude", "last_yr")
    latest = F.col("last_yr") == _records(spark, folder).agg(F.max(YEAR)).scalar()
    found = nearest_places(trees.where(~latest), trees.where(latest), "tree_id")
    return trees.join(found, "tree_id").select("tree_id", "last_yr", "nearest_id", "distance_m")


def species_top_by_borough(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The ``n`` most treated species of every borough and year, with their share of its records."""
    records = _records(spark, folder).where(cat.has_category("borough"))
    return cat.top_shares(records, "species", ["borough", YEAR], n)


SPECIES_TOP_BY_BOROUGH_SQL = """
SELECT borough, yr, row_number() OVER (PARTITION BY borough, yr ORDER BY count(*) DESC, species) AS rank, species,
       count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY borough, yr) AS share
FROM tree_treatments WHERE borough <> '' AND species <> '' GROUP BY borough, yr, species QUALIFY rank <= 3
"""

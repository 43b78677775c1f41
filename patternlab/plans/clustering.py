"""Jobs that cluster territories by their plants, and plants by their territories.

The incidence table pairs each territory code written on a plant line (the
entity, exactly as written) with the plant name (the feature). Clustering
uses only codes on the territories allow-list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patternlab import workspace
from patternlab.operators import clustering as cl
from patternlab.operators import row_kmeans
from patternlab.plans.baskets import plant_baskets
from patternlab.sources.plant_lines import mining_items
from patternlab.sources.tables import read_table


def territories(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "territories")


def state_incidence(spark: SparkSession, folder: str) -> DataFrame:
    """``entity, feature``: every (code as written, plant name) pair of the plant list, once."""
    baskets = plant_baskets(spark, folder)
    return baskets.select(F.explode(mining_items(F.col("items"))).alias("entity"), F.col("name").alias("feature")).distinct()


def allowed_incidence(spark: SparkSession, folder: str) -> DataFrame:
    return cl.restrict(state_incidence(spark, folder), territories(spark, folder))


def state_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every code found with its sorted plant names and their number."""
    return cl.profiles(state_incidence(spark, folder))


def allowed_state_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles of the codes on the territories allow-list."""
    return cl.restrict(state_profiles(spark, folder), territories(spark, folder))


def plant_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct plant names numbered 0.. in code-point order."""
    return cl.vocabulary(plant_baskets(spark, folder).select("name"))


def state_binary_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse 0/1 plant vectors of the allowed territories."""
    return cl.binary_vectors(allowed_incidence(spark, folder), plant_vocabulary(spark, folder))


def state_pair_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Squared distance and shared plants for every pair of allowed territories."""
    return cl.pair_distances(allowed_incidence(spark, folder))


def state_nearest_states(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The three territories with the most similar plant sets, for every allowed territory."""
    return cl.nearest(state_pair_distance(spark, folder), k)


def _entities(incidence: DataFrame) -> DataFrame:
    return incidence.groupBy("entity").agg(F.count(F.lit(1)).alias("n"))


def state_seed_centroids(spark: SparkSession, folder: str, k: int = 3, seed: int = 123) -> DataFrame:
    """k distinct allowed territories chosen by the seeded hash, numbered from 0."""
    return cl.seed_entities(_entities(allowed_incidence(spark, folder)), k, seed)


def _first_assignment(spark, folder, k, seed):
    inc = allowed_incidence(spark, folder)
    seeds = cl.seed_entities(_entities(inc), k, seed)
    cents = cl.seed_centroids(seeds, inc)
    return cl.assign(_entities(inc), inc, cents), inc


def state_first_assignment(spark: SparkSession, folder: str, k: int = 3, seed: int = 123) -> DataFrame:
    """Every allowed territory assigned to its nearest seed territory (the first k-means step).

    The distance to a seed is the size of the symmetric difference of the
    plant sets. Each cluster's sorted member list is written beside it.
    """
    first, _ = _first_assignment(spark, folder, k, seed)
    first = workspace.write_table(first, "state_first_assignment")
    members = first.groupBy("cluster").agg(F.array_sort(F.collect_list("entity")).alias("members"))
    workspace.write_table(members, "state_first_assignment_members")
    return first.select("entity", "cluster", F.col("distance").cast("bigint").alias("distance"))


def state_centroid_update(spark: SparkSession, folder: str, k: int = 3, seed: int = 123) -> DataFrame:
    """Centroids of the first assignment: hits, members and the coordinate hits / members per plant."""
    first, inc = _first_assignment(spark, folder, k, seed)
    first = workspace.checkpoint(first)
    members = first.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"))
    hits = first.join(inc, "entity").groupBy("cluster", "feature").agg(F.count(F.lit(1)).alias("hits"))
    out = hits.join(members, "cluster")
    return out.select(
        "cluster", F.col("feature").alias("plant"), "hits", "members", (F.col("hits") / F.col("members")).alias("coord")
    )


def _run_key(spark: SparkSession, folder: str, *settings: int) -> str:
    """Names runs by their settings and by what the tables held, so that changed tables start afresh."""
    tables = [f"{workspace.local_path(folder)}/{t}.parquet" for t in ("plant_lines", "territories")]
    return workspace.source_key(*tables, workspace.input_record(spark, *tables), *settings)


def run_state_kmeans(spark: SparkSession, folder: str, k: int = 10, seed: int = 123,
                     max_iter: int = 100) -> cl.KMeansResult:
    """Seeded k-means over the allowed territories; rounds are saved and a rerun resumes.

    The clusters' sorted member lists are written beside the rounds.
    """
    inc = workspace.checkpoint(allowed_incidence(spark, folder))
    ents = _entities(inc)
    seeds = cl.seed_entities(ents, k, seed)
    run_dir = workspace.open_run(spark, "state_kmeans", _run_key(spark, folder, k, seed, max_iter))
    return cl.kmeans(ents, inc, seeds, run_dir, max_iter)


def state_kmeans(spark: SparkSession, folder: str, k: int = 10, seed: int = 123, max_iter: int = 100) -> DataFrame:
    """Final cluster and squared distance to its mean for every allowed territory."""
    return run_state_kmeans(spark, folder, k, seed, max_iter).assignment


def state_kmeans_cost(spark: SparkSession, folder: str, k: int = 10, seed: int = 123,
                      max_iter: int = 100) -> DataFrame:
    """Cost, changed assignments and live clusters of every round of the territory k-means."""
    return run_state_kmeans(spark, folder, k, seed, max_iter).trace


SWEEP = [(10, 123), (2, 7070), (14, 28447)]


def state_kmeans_sweep(spark: SparkSession, folder: str, settings=None, max_iter: int = 100) -> DataFrame:
    """Clusters (size and sorted members) of the territory k-means for several (k, seed).

    The runs are independent, so they are submitted from separate threads and
    their small jobs share the cluster instead of running one after another.
    """
    from concurrent.futures import ThreadPoolExecutor

    chosen = list(settings or SWEEP)

    def run(setting):
        k, seed = setting
        res = run_state_kmeans(spark, folder, k, seed, max_iter)
        return res.members().select(
            F.lit(k).cast("int").alias("k"), F.lit(seed).cast("int").alias("seed"), "cluster", "size", "members"
        )

    with ThreadPoolExecutor(max_workers=len(chosen)) as pool:
        parts = list(pool.map(run, chosen))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def plant_rows(spark: SparkSession, folder: str) -> DataFrame:
    """``entity, feats``: every plant line's number and its fields after the name, as written."""
    fields = F.split("line", ",", -1)
    return read_table(spark, folder, "plant_lines").select(
        F.col("line_no").alias("entity"), F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0))).alias("feats")
    )


def run_plant_kmeans(spark: SparkSession, folder: str, k: int = 8, seed: int = 123,
                     max_iter: int = 20) -> cl.KMeansResult:
    """Seeded k-means over every plant line; rounds are saved and a rerun resumes.

    The vector space is the territories allow-list, which is fixed and short.
    """
    codes = sorted(r.code for r in territories(spark, folder).select("code").distinct().collect())
    rows = plant_rows(spark, folder)
    run_dir = workspace.open_run(spark, "plant_kmeans", _run_key(spark, folder, k, seed, max_iter))
    return row_kmeans.kmeans(rows, codes, cl.seed_entities(rows, k, seed), run_dir, max_iter)


def plant_kmeans(spark: SparkSession, folder: str, k: int = 8, seed: int = 123, max_iter: int = 20) -> DataFrame:
    """Final cluster and squared distance to its mean for every plant line."""
    res = run_plant_kmeans(spark, folder, k, seed, max_iter)
    return res.assignment.select(F.col("entity").alias("basket_id"), "cluster", "distance")


def plant_cluster_summary(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Lines of every plant cluster, and the ``n`` territories that most of them name."""
    found = workspace.write_table(run_plant_kmeans(spark, folder).assignment.select("entity", "cluster"), "plant_clusters")
    return cl.cluster_summary(found, plant_rows(spark, folder), territories(spark, folder).select("code"), n)


# SQL that states the same results (DuckDB dialect).
INCIDENCE_SQL = """
WITH b AS (SELECT line_no, string_split(line, ',') AS p FROM plant_lines),
inc AS (
  SELECT DISTINCT e AS entity, feature FROM (
    SELECT unnest(list_distinct(list_filter(p[2:], lambda x: x <> ''))) AS e, p[1] AS feature FROM b)),
ainc AS (SELECT * FROM inc WHERE entity IN (SELECT code FROM territories)),
ents AS (SELECT entity, count(*) AS n FROM ainc GROUP BY entity)
"""

STATE_PROFILES_SQL = INCIDENCE_SQL + """
SELECT entity, list_sort(list(feature)) AS plants, count(*) AS n_plants FROM inc GROUP BY entity
"""

ALLOWED_STATE_PROFILES_SQL = INCIDENCE_SQL + """
SELECT entity, list_sort(list(feature)) AS plants, count(*) AS n_plants FROM ainc GROUP BY entity
"""

PLANT_VOCABULARY_SQL = INCIDENCE_SQL + """
SELECT name, row_number() OVER (ORDER BY name) - 1 AS idx FROM (SELECT DISTINCT p[1] AS name FROM b)
"""

STATE_BINARY_VECTORS_SQL = INCIDENCE_SQL + """,
voc AS (SELECT name, row_number() OVER (ORDER BY name) - 1 AS idx FROM (SELECT DISTINCT p[1] AS name FROM b))
SELECT entity, (SELECT count(*) FROM voc) AS size, list_sort(list(idx)) AS indices
FROM ainc JOIN voc ON voc.name = ainc.feature GROUP BY entity
"""

_PAIRS_SQL = INCIDENCE_SQL + """,
sh AS (SELECT a.entity AS ea, b.entity AS eb, count(*) AS shared
       FROM ainc a JOIN ainc b ON a.feature = b.feature AND a.entity < b.entity GROUP BY 1, 2),
pd AS (SELECT x.entity AS entity_a, y.entity AS entity_b,
              x.n + y.n - 2 * coalesce(sh.shared, 0) AS distance, coalesce(sh.shared, 0) AS shared
       FROM ents x JOIN ents y ON x.entity < y.entity
       LEFT JOIN sh ON sh.ea = x.entity AND sh.eb = y.entity)
"""

STATE_PAIR_DISTANCE_SQL = _PAIRS_SQL + "SELECT entity_a, entity_b, distance, shared FROM pd"

STATE_NEAREST_STATES_SQL = _PAIRS_SQL + """
SELECT entity, rank, neighbour, distance FROM (
  SELECT entity, neighbour, distance,
         CAST(row_number() OVER (PARTITION BY entity ORDER BY distance, neighbour) AS INTEGER) AS rank
  FROM (SELECT entity_a AS entity, entity_b AS neighbour, distance FROM pd
        UNION ALL SELECT entity_b, entity_a, distance FROM pd))
WHERE rank <= 3
"""

STATE_SEED_CENTROIDS_SQL = INCIDENCE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY md5('123:' || entity), entity) - 1 AS INTEGER) AS cluster, entity
FROM ents ORDER BY md5('123:' || entity), entity LIMIT 3
"""

_FIRST_SQL = INCIDENCE_SQL + """,
seeds AS (SELECT CAST(row_number() OVER (ORDER BY md5('123:' || entity), entity) - 1 AS INTEGER) AS cluster,
                 entity FROM ents ORDER BY md5('123:' || entity), entity LIMIT 3),
sh AS (SELECT a.entity, s.cluster, count(*) AS shared
       FROM ainc a JOIN ainc sa ON sa.feature = a.feature JOIN seeds s ON s.entity = sa.entity GROUP BY 1, 2),
d AS (SELECT e.entity, s.cluster, e.n + se.n - 2 * coalesce(sh.shared, 0) AS distance
      FROM ents e CROSS JOIN seeds s JOIN ents se ON se.entity = s.entity
      LEFT JOIN sh ON sh.entity = e.entity AND sh.cluster = s.cluster),
first AS (SELECT entity, cluster, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY entity ORDER BY distance, cluster) AS rn FROM d) WHERE rn = 1)
"""

STATE_FIRST_ASSIGNMENT_SQL = _FIRST_SQL + "SELECT entity, cluster, distance FROM first"

STATE_CENTROID_UPDATE_SQL = _FIRST_SQL + """
SELECT f.cluster, a.feature AS plant, count(*) AS hits, m.members, count(*) / m.members AS coord
FROM first f JOIN ainc a ON a.entity = f.entity
JOIN (SELECT cluster, count(*) AS members FROM first GROUP BY cluster) m ON m.cluster = f.cluster
GROUP BY f.cluster, a.feature, m.members
"""

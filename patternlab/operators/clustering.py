"""Clustering of set-valued entities: profiles, 0/1 vectors, distances and k-means.

The data model is the long-form incidence table ``entity, feature`` (one
row per entity holding a feature). A 0/1 vector is never materialised as a
dense list: squared Euclidean distances between sets are sizes of symmetric
differences, and distances to a centroid follow from per-feature hit counts.

For an entity with feature set A and a cluster of m members of which h(f)
hold feature f (so the centroid coordinate is h(f) / m)::

    distance^2 = (m^2 |A| - 2 m sum_{f in A} h(f) + sum_f h(f)^2) / m^2

The numerator and denominator are integers, so candidates are compared
exactly by cross-multiplying in decimal(38, 0); ties go to the lowest
cluster number. A seed is a cluster with m = 1, so the same step serves the
first assignment and every later round.

The entity-by-centroid overlap is an equi-join on the feature and a grouped
sum; the per-cluster summary (k rows) travels as a literal array. Whether the
centroid table is broadcast or shuffled is left to adaptive execution.

``kmeans`` is for short lists of entities with any number of features. It reads
the incidence table once, for the distances d between all entities. For a
cluster C of m members, those also give the distances to its mean::

    distance^2 = (2 m sum_{c in C} d(A, c) - sum_{b, c in C} d(b, c)) / 2 m^2

so its rounds don't touch the features again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patternlab import workspace
from patternlab.functions.hashing import seeded_md5
from patternlab.functions.indexing import dense_sorted_index

ENTITY, FEATURE = "entity", "feature"
EXACT = "decimal(38,0)"


# ---------------------------------------------------------------- profiles

def profiles(incidence: DataFrame, entity: str = ENTITY, feature: str = FEATURE,
             features_col: str = "plants", count_col: str = "n_plants") -> DataFrame:
    """``entity, features (sorted), count`` from a distinct incidence table.

    The feature array of an entity holds all its features, so its size is
    that of the entity's set; that array is the requested output here.
    Computations downstream use the incidence table instead.
    """
    return incidence.groupBy(entity).agg(
        F.array_sort(F.collect_list(feature)).alias(features_col), F.count(F.lit(1)).alias(count_col)
    )


def restrict(df: DataFrame, allowed: DataFrame, entity: str = ENTITY, allowed_col: str = "code") -> DataFrame:
    """Rows of ``df`` whose entity is exactly on the allow-list (a small, fixed table)."""
    keys = allowed.select(F.col(allowed_col).alias(entity)).distinct()
    return df.join(F.broadcast(keys), entity, "left_semi")


def vocabulary(names: DataFrame, name_col: str = "name") -> DataFrame:
    """``name, idx``: distinct names numbered 0.. in code-point order."""
    return dense_sorted_index(names, name_col, "idx")


def binary_vectors(incidence: DataFrame, vocab: DataFrame, entity: str = ENTITY, feature: str = FEATURE,
                   name_col: str = "name") -> DataFrame:
    """``entity, size, indices``: sparse 0/1 vectors over the vocabulary."""
    size = vocab.agg(F.count(F.lit(1))).scalar()
    joined = incidence.join(vocab.withColumnRenamed(name_col, feature), feature)
    return joined.groupBy(entity).agg(F.array_sort(F.collect_list("idx")).alias("indices")).select(
        entity, size.alias("size"), "indices"
    )


def _pairs_of(arr: Column) -> Column:
    """Every (a, b) with a before b in a sorted array, as structs."""
    return F.flatten(
        F.transform(
            arr,
            lambda x, i: F.transform(
                F.slice(arr, i + 2, F.greatest(F.size(arr), F.lit(1))), lambda y: F.struct(x.alias("a"), y.alias("b"))
            ),
        )
    )


def pair_distances(incidence: DataFrame, entity: str = ENTITY, feature: str = FEATURE,
                   entities: DataFrame | None = None) -> DataFrame:
    """``entity_a, entity_b, distance, shared`` for every unordered pair of entities.

    ``entities`` (entity, n) names them if some have no feature.

    shared counts features held by both: every feature lists its entities
    (bounded by the number of entities), emits their pairs locally, and the
    pair counts are partially aggregated before the shuffle. The list of
    all pairs comes from the entity list itself, so pairs sharing nothing are
    kept.
    """
    if entities is None:
        entities = incidence.groupBy(entity).agg(F.count(F.lit(1)).alias("n"))
    holders = incidence.groupBy(feature).agg(F.array_sort(F.collect_list(entity)).alias("_es"))
    shared = (
        holders.select(F.explode(_pairs_of(F.col("_es"))).alias("_p"))
        .groupBy(F.col("_p.a").alias("entity_a"), F.col("_p.b").alias("entity_b"))
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    every = entities.agg(F.array_sort(F.collect_list(F.struct(F.col(entity).alias("e"), "n"))).alias("_l"))
    pairs = every.select(F.explode(_pairs_of(F.col("_l"))).alias("_p")).select(
        F.col("_p.a.e").alias("entity_a"), F.col("_p.b.e").alias("entity_b"),
        F.col("_p.a.n").alias("_na"), F.col("_p.b.n").alias("_nb"),
    )
    out = pairs.join(shared, ["entity_a", "entity_b"], "left").withColumn("shared", F.coalesce("shared", F.lit(0)))
    return out.select(
        "entity_a", "entity_b",
        (F.col("_na") + F.col("_nb") - 2 * F.col("shared")).cast("bigint").alias("distance"),
        F.col("shared").cast("bigint").alias("shared"),
    )


def nearest(distances: DataFrame, k: int = 3) -> DataFrame:
    """``entity, rank, neighbour, distance``: the k closest others, ties by code."""
    both = distances.select(
        F.col("entity_a").alias("entity"), F.col("entity_b").alias("neighbour"), "distance"
    ).unionByName(
        distances.select(F.col("entity_b").alias("entity"), F.col("entity_a").alias("neighbour"), "distance")
    )
    order = Window.partitionBy("entity").orderBy(F.col("distance").asc(), F.col("neighbour").asc())
    ranked = both.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("entity", "rank", "neighbour", "distance")


def has_feature(probes: DataFrame, incidence: DataFrame, entity: str = ENTITY, feature: str = FEATURE) -> DataFrame:
    """Probes with ``has``: true when the incidence holds (entity, feature),
    false when the entity is known but lacks the feature, null for an unknown entity."""
    hits = incidence.select(entity, feature).distinct().withColumn("_hit", F.lit(True))
    known = incidence.select(entity).distinct().withColumn("_known", F.lit(True))
    joined = probes.join(hits, [entity, feature], "left").join(known, entity, "left")
    return joined.withColumn(
        "has", F.when(F.col("_hit"), F.lit(True)).when(F.col("_known"), F.lit(False))
    ).drop("_hit", "_known")


# ---------------------------------------------------------------- k-means

def seed_entities(entities: DataFrame, k: int, seed: int, entity: str = ENTITY) -> DataFrame:
    """``cluster, entity``: the first k entities by MD5 of 'seed:entity', then entity."""
    key = seeded_md5(seed, entity)
    picked = entities.select(entity).distinct().select(entity, key.alias("_h")).orderBy("_h", entity).limit(k)
    order = Window.orderBy("_h", entity)
    return picked.select((F.row_number().over(order) - 1).cast("int").alias("cluster"), entity)


@dataclass
class Centroids:
    """Per-cluster feature hit counts and the k-row summary (cluster, m, sumsq)."""

    hits: DataFrame
    summary: list[tuple[int, int, int]]


def centroids_from(assignment: DataFrame, incidence: DataFrame, entity: str = ENTITY,
                   feature: str = FEATURE) -> Centroids:
    """Centroids of an assignment ``entity, cluster``: hits per (cluster, feature) and sizes of the non-empty clusters."""
    members = assignment.groupBy("cluster").agg(F.count(F.lit(1)).alias("m"))
    hits = assignment.select(entity, "cluster").join(incidence, entity).groupBy("cluster", feature).agg(
        F.count(F.lit(1)).alias("hits")
    )
    hits = hits.persist()
    sq = hits.groupBy("cluster").agg(
        F.sum(F.col("hits").cast(EXACT) * F.col("hits").cast(EXACT)).alias("sumsq")
    )
    rows = members.join(sq, "cluster", "left").orderBy("cluster").collect()
    return Centroids(hits, [(int(r.cluster), int(r.m), int(r.sumsq or 0)) for r in rows])


def _summary_array(c: Centroids) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(cl).cast("int").alias("cluster"),
                F.lit(m).cast(EXACT).alias("m"),
                F.lit(str(sq)).cast(EXACT).alias("sumsq"),
            )
            for cl, m, sq in c.summary
        ]
    )


def _overlaps(incidence: DataFrame, c: Centroids, entity: str, feature: str) -> DataFrame:
    """``entity, cluster, dot``: sum of hits over the entity's features, per cluster it meets."""
    hits = c.hits.select("cluster", feature, "hits")
    return incidence.join(hits, feature).groupBy(entity, "cluster").agg(F.sum("hits").alias("dot"))


def _closest(cands: Column) -> Column:
    """The first of the (cluster, num, den) in an array whose num / den is smallest, compared exactly."""
    return F.aggregate(
        cands,
        F.element_at(cands, 1),
        lambda acc, x: F.when(x["num"] * acc["den"] < acc["num"] * x["den"], x).otherwise(acc),
    )


def assign(entities: DataFrame, incidence: DataFrame, c: Centroids, entity: str = ENTITY,
           feature: str = FEATURE) -> DataFrame:
    """``entity, cluster, distance``: every entity to its nearest centroid (exact, ties to lowest).

    ``entities`` is ``entity, n`` with n = the size of the entity's set
    (entities without features included).
    """
    dots = _overlaps(incidence, c, entity, feature).groupBy(entity).agg(
        F.map_from_entries(F.collect_list(F.struct("cluster", "dot"))).alias("_dots")
    )
    rows = entities.join(dots, entity, "left")
    summary = _summary_array(c)
    n = F.col("n").cast(EXACT)

    def candidate(s):
        dot = F.coalesce(F.try_element_at(F.col("_dots"), s["cluster"]), F.lit(0)).cast(EXACT)
        num = s["m"] * s["m"] * n - F.lit(2).cast(EXACT) * s["m"] * dot + s["sumsq"]
        return F.struct(s["cluster"].alias("cluster"), num.alias("num"), (s["m"] * s["m"]).alias("den"))

    return _with_distance(rows.select(entity, _closest(F.transform(summary, candidate)).alias("_b")).select(entity, "_b.*"))


def _with_distance(rows: DataFrame) -> DataFrame:
    """``rows`` with num and den replaced by their quotient."""
    return rows.withColumn("distance", F.col("num").cast("double") / F.col("den").cast("double")).drop("num", "den")


@dataclass
class KMeansResult:
    assignment: DataFrame  # entity, cluster, distance to the final cluster mean
    rounds: int
    converged: bool
    trace: DataFrame  # round, cost, changed, clusters
    round_paths: list[str] = field(default_factory=list)

    def members(self, entity: str = ENTITY) -> DataFrame:
        """``cluster, size, members``: each cluster's sorted member list."""
        return self.assignment.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("size"), F.array_sort(F.collect_list(entity)).alias("members")
        )


def empty_result(spark, keys: DataFrame, entity: str) -> KMeansResult:
    """The result of a run without entities: no rows, no rounds."""
    empty = keys.limit(0).select(entity, F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance"))
    trace = spark.range(0).select(
        F.lit(0).cast("int").alias("round"), F.lit(0.0).alias("cost"), F.lit(0).cast("bigint").alias("changed"),
        F.lit(0).cast("int").alias("clusters"),
    )
    return KMeansResult(empty, 0, True, trace, [])


def trace_frame(spark, stats: list[tuple[int, float, int, int]]) -> DataFrame:
    """The per-round statistics as a DataFrame built from literals (no Python worker)."""
    rows = [
        F.struct(F.lit(r).cast("int").alias("round"), F.lit(c).cast("double").alias("cost"),
                 F.lit(ch).cast("bigint").alias("changed"), F.lit(k).cast("int").alias("clusters"))
        for r, c, ch, k in stats
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def report_run(spark, run_dir: str, rounds: int, converged: bool, trace: DataFrame) -> None:
    """Write the run's rounds, convergence and per-round trace beside its rounds."""
    summary = trace.select(
        "round", "cost", "changed", "clusters",
        F.lit(rounds).cast("int").alias("rounds_run"), F.lit(converged).alias("converged"),
    )
    workspace.write_unit(summary.coalesce(1), f"{run_dir}/report")


def seed_centroids(seeds: DataFrame, incidence: DataFrame, entity: str = ENTITY, feature: str = FEATURE) -> Centroids:
    """Centroids of clusters that each hold exactly one seed entity."""
    return centroids_from(seeds.select(entity, "cluster"), incidence, entity, feature)


def _to_means(pairs: DataFrame, clusters: DataFrame, entity: str) -> DataFrame:
    """``entity, cluster, num, den``: the squared distance num / den of every entity to every cluster's mean."""
    members = clusters.select(F.col(entity).alias("_other"), "cluster")
    sums = pairs.join(members, "_other").groupBy(entity, "cluster").agg(
        F.sum("distance").cast(EXACT).alias("total"), F.count(F.lit(1)).cast(EXACT).alias("m")
    )
    within = sums.join(clusters.select(entity, "cluster"), [entity, "cluster"]).groupBy("cluster").agg(
        F.sum("total").cast(EXACT).alias("within")
    )
    m, two = F.col("m"), F.lit(2).cast(EXACT)
    return sums.join(within, "cluster").select(
        entity, "cluster", (two * m * F.col("total") - F.col("within")).cast(EXACT).alias("num"), (two * m * m).cast(EXACT).alias("den")
    )


def kmeans(entities: DataFrame, incidence: DataFrame, seeds: DataFrame, run_dir: str, max_iter: int = 100,
           entity: str = ENTITY, feature: str = FEATURE) -> KMeansResult:
    """Lloyd's algorithm from seed entities until no assignment changes or ``max_iter`` rounds.

    ``entities`` is ``entity, n`` with n = the size of the entity's set. Every
    pair of them is compared, so their list must be short; ``row_kmeans`` takes
    long ones.

    Round 0 assigns every entity to its nearest seed; round r >= 1 assigns to
    the means of round r - 1's clusters. Each round's assignment is written
    under ``run_dir/round=<r>`` (cutting the lineage of the loop); a rerun
    with the same ``run_dir`` resumes after the last committed round. The
    clusters' sorted member lists are written to ``run_dir/members``.
    """
    spark = entities.sparkSession
    distances = pair_distances(incidence, entity, feature, entities).persist()
    a, b = F.col("entity_a"), F.col("entity_b")
    pairs = workspace.checkpoint(
        distances.select(a.alias(entity), b.alias("_other"), "distance")
        .unionByName(distances.select(b.alias(entity), a.alias("_other"), "distance"))
        .unionByName(entities.select(entity, F.col(entity).alias("_other"), F.lit(0).cast("bigint").alias("distance")))
    )
    distances.unpersist()
    key_type = entities.schema[entity].dataType.simpleString()
    round_rows = f"{entity} {key_type}, cluster int, distance double, prev int"
    paths: list[str] = []
    stats: list[tuple[int, float, int, int]] = []
    clusters = seeds.select(entity, "cluster")
    converged = False
    while not converged and len(paths) <= max_iter:
        unit = f"{run_dir}/round={len(paths)}"
        done = workspace.committed_attempt(spark, unit)
        if done is None:
            found = _to_means(pairs, clusters, entity).groupBy(entity).agg(
                F.array_sort(F.collect_list(F.struct("cluster", "num", "den"))).alias("_c")
            )
            out = _with_distance(found.select(entity, _closest(F.col("_c")).alias("_b")).select(entity, "_b.*"))
            if paths:
                out = out.join(clusters.select(entity, F.col("cluster").alias("prev")), entity)
            else:
                out = out.withColumn("prev", F.lit(None).cast("int"))
            done = workspace.write_unit(out.select(entity, "cluster", "distance", "prev"), unit)
        clusters = spark.read.schema(round_rows).parquet(done)
        cost, changed, live = clusters.agg(
            F.sum("distance"), F.count_if(~F.col("cluster").eqNullSafe(F.col("prev"))), F.count_distinct("cluster")
        ).first()
        if not live:
            return empty_result(spark, entities.select(entity), entity)
        stats.append((len(paths), cost, changed, live))
        converged = bool(paths) and changed == 0
        paths.append(done)
    final = clusters.select(entity, "cluster", "distance")
    if not converged:
        final = _with_distance(_to_means(pairs, clusters, entity).join(clusters.select(entity, "cluster"), [entity, "cluster"]))
    trace = trace_frame(spark, stats)
    result = KMeansResult(final, len(paths) - 1, converged, trace, paths)
    workspace.write_unit(result.members(entity), f"{run_dir}/members")
    report_run(spark, run_dir, result.rounds, converged, trace)
    return result


def cluster_summary(assignment: DataFrame, entities: DataFrame, allowed: DataFrame, n: int) -> DataFrame:
    """``cluster, lines, territories, territory_lines``: members of each cluster and its ``n`` most frequent features.

    ``entities`` holds ``entity, feats``; features outside ``allowed`` (``code``) don't count. Ties go to the smallest.
    """
    held = entities.select("entity", F.explode(F.array_distinct("feats")).alias("code")).join(allowed.distinct(), "code", "left_semi")
    counted = held.join(assignment, "entity").groupBy("cluster", "code").agg(F.count(F.lit(1)).alias("_n"))
    rank = F.row_number().over(Window.partitionBy("cluster").orderBy(F.col("_n").desc(), "code"))
    top = counted.withColumn("_rank", rank).where(F.col("_rank") <= n)
    top = top.groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("_rank", "code", "_n"))).alias("_top"))
    lines = assignment.groupBy("cluster").agg(F.count(F.lit(1)).alias("lines"))
    return lines.join(top, "cluster", "left").select(
        "cluster", "lines", F.coalesce("_top.code", F.array().cast("array<string>")).alias("territories"),
        F.coalesce("_top._n", F.array().cast("array<bigint>")).alias("territory_lines"),
    )

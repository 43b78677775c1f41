"""The nearest of many places for every asked place, however far away it is.

Places are points on a sphere, compared by straight lines through it, which
order them as distances along the surface do; poles and the date line need no
care. Space is cut into cubes, each into smaller ones, down to a metre. One place
of each cube that holds the asked place bounds the distance. From the smallest
cubes that are wider than twice this bound, the asked place goes down level by
level: a cube is left out when all of it is farther away than a place already
known. So a place with near neighbours looks at few small cubes, and a lonely
one at a few cubes of each level, not at every place.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patternlab import workspace

RADIUS_M = 6_371_000.0
EDGES_M = [2**k for k in range(24, -1, -2)]  # the first holds the whole sphere
CROWDED_M = 4096  # cubes from this size on may hold a whole city, so their askers are spread over tasks
SPREAD = 32
ROUNDING_M = 1e-6
AXES = ("x", "y", "z")


def _points(places: DataFrame, key: str, latitude: str, longitude: str) -> DataFrame:
    """``id, x, y, z`` in metres from a corner of the first cube, for places with a position."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    found = places.select(F.col(key).alias("id"), *[((a + 1) * RADIUS_M).alias(name) for name, a in zip(AXES, axes)])
    return found.where(" AND ".join(f"NOT isnan({a})" for a in AXES)).distinct()


def _cube(edge: int) -> Column:
    return F.struct(*[F.floor(F.col(a) / edge).alias(a) for a in AXES])


def _length(parts: list[Column]) -> Column:
    return F.sqrt(sum((p * p for p in parts[1:]), parts[0] * parts[0]))


def _bounded(asked: DataFrame, points: DataFrame) -> DataFrame:
    """``id, x, y, z, known``: the distance to the nearest of one place from each cube around the asked one."""
    cubes = F.explode(F.array(*[F.struct(F.lit(e).alias("edge"), _cube(e).alias("cube")) for e in EDGES_M])).alias("at")
    copies = F.when(F.col("at.edge") >= CROWDED_M, SPREAD).otherwise(1)
    held = points.select(F.struct(*AXES).alias("place"), cubes).groupBy("at").agg(F.min("place").alias("place"))
    held = held.withColumn("share", F.explode(F.sequence(F.lit(0), copies - 1)))
    asks = asked.select("id", *AXES, cubes).withColumn("share", F.pmod(F.hash("id"), copies))
    known = _length([F.col("place")[a] - F.col(a) for a in AXES])
    return asks.join(held, ["at", "share"]).groupBy("id", *AXES).agg(F.min(known).alias("known"))


def _around(edge: int) -> Column:
    """The cubes within ``known`` of an asked place, at most two along each axis."""
    if edge == EDGES_M[0]:
        return F.array(F.struct(*[F.lit(0).cast("long").alias(a) for a in AXES]))
    ends = [[F.floor((F.col(a) + sign * (F.col("known") + ROUNDING_M)) / edge).alias(a) for sign in (-1, 1)] for a in AXES]
    return F.array_distinct(F.array(*[F.struct(*corner) for corner in product(*ends)]))


def _parts(points: DataFrame, edge: int, smaller: int | None) -> DataFrame:
    """``cube, parts``: the cubes of the ``smaller`` edge in each cube with one place of each; places themselves at the end."""
    place = F.struct("id", *AXES)
    if smaller:
        points = points.groupBy(_cube(smaller).alias("part")).agg(F.min(place).alias("place")).select("part", "place", "place.*")
    else:
        points = points.select(F.lit(None).cast("struct<x:bigint,y:bigint,z:bigint>").alias("part"), place.alias("place"), *AXES)
    return points.groupBy(_cube(edge).alias("cube")).agg(F.collect_list(F.struct("part", "place")).alias("parts"))


def nearest_places(asked: DataFrame, places: DataFrame, key: str, latitude: str = "latitude", longitude: str = "longitude") -> DataFrame:
    """``key, nearest_id, distance_m`` for every distinct asked key and position.

    Both results are null if no place has a position. Asked places without a
    position are left out. Of places equally near any one is named.
    """
    asked = _points(asked, key, latitude, longitude)
    # Places at the same position are as good as one.
    points = _points(places, key, latitude, longitude).groupBy(*AXES).agg(F.min("id").alias("id"))
    # Every level reads the bounds.
    bounded = workspace.write_table(_bounded(asked, points), "place_bounds")
    width, at = 2 * (F.col("known") + ROUNDING_M), None
    for edge, smaller in zip(EDGES_M, [*EDGES_M[1:], None]):
        fits = (width <= edge) if edge < EDGES_M[0] else F.lit(True)
        starts = bounded.where(fits & (width > smaller) if smaller else fits).withColumn("cubes", _around(edge))
        at = at.unionByName(starts) if at else starts
        copies = SPREAD if edge >= CROWDED_M else 1
        parts = _parts(points, edge, smaller).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
        asks = at.select("id", *AXES, "known", F.explode("cubes").alias("cube"), F.pmod(F.hash("id"), F.lit(copies)).alias("share"))

        def measured(p: Column) -> Column:
            to_place = _length([p["place"][a] - F.col(a) for a in AXES])
            outside = lambda a: F.greatest(p["part"][a] * smaller - F.col(a), F.col(a) - (p["part"][a] + 1) * smaller, F.lit(0.0))
            least = _length([outside(a) for a in AXES]) if smaller else to_place
            return F.struct(to_place.alias("known"), p["place"]["id"].alias("place"), least.alias("least"), p["part"].alias("part"))

        met = asks.join(parts, ["cube", "share"]).withColumn("found", F.transform("parts", measured))
        if not smaller:
            best = met.groupBy("id", *AXES).agg(F.min(F.array_min(F.transform("found", lambda p: F.struct(p["known"], p["place"])))).alias("best"))
            break
        known = F.least("known", F.array_min("found")["known"])
        near = F.filter("found", lambda p: p["least"] <= F.col("known") + ROUNDING_M)
        held = met.withColumn("known", known).select("id", *AXES, "known", near.alias("found"))
        held = held.groupBy("id", *AXES).agg(F.min("known").alias("known"), F.flatten(F.collect_list("found")).alias("found"))
        at = held.select("id", *AXES, "known", F.transform(near, lambda p: p["part"]).alias("cubes"))
    straight = F.col("best")["known"]
    return asked.join(best, ["id", *AXES], "left").select(
        F.col("id").alias(key), F.col("best")["place"].alias("nearest_id"),
        F.when(straight.isNotNull(), 2 * RADIUS_M * F.asin(F.least(straight / (2 * RADIUS_M), F.lit(1.0)))).alias("distance_m"),
    )

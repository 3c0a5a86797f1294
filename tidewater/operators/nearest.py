"""The nearest of many places on the globe, for each of many others.

Positions become points on the unit sphere, so the date line and the poles
need no care. Space is cut into cubes. A position looks at the places in its
own cube and the 26 around it; if the nearest of them is no farther than one
edge, nothing outside can be nearer. The others look again with cubes of four
times the edge, until all are settled.

The first cubes are so small that none holds more than a few places, however
close together most places lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import fresh_path

EARTH_KM = 6371.0
EDGES = [2.0 * 4.0**-k for k in range(9)]  # from the whole sphere down to about 200 metres
FULL_CUBE = 32


def great_circle_km(lat: Column, long: Column, other_lat: Column, other_long: Column) -> Column:
    """Distance on a sphere of the Earth's mean radius, by the haversine formula."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(long, other_long)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))


def _cube(lat: Column, long: Column, edge: float | Column) -> dict[str, Column]:
    lat, long = F.radians(lat), F.radians(long)
    point = {"_x": F.cos(lat) * F.cos(long), "_y": F.cos(lat) * F.sin(long), "_z": F.sin(lat)}
    return {axis: F.floor(value / edge) for axis, value in point.items()}


def least_distances(pairs: DataFrame) -> DataFrame:
    """The least distance of each position.

    Only numbers are compared, so a task holds a row per position. Ids are
    text, which would make Spark sort all pairs; they are compared afterwards,
    for the nearest places alone.
    """
    return pairs.groupBy("lat", "long").agg(F.min("distance_km").alias("_least"))


def nearest(positions: DataFrame, places: DataFrame, place_id: str) -> DataFrame:
    """Add to each of ``positions`` the id of the nearest of ``places`` and ``distance_km``.

    Both have ``lat`` and ``long`` in degrees. Equal distances go to the
    smaller id. Rows without a position, and all rows if there are no places,
    get nulls.
    """
    spark = positions.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        path = fresh_path(spark, "nearest")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    positions = stored(positions)
    located = lambda df: df.where(F.col("lat").between(-90, 90) & (F.abs("long") <= 360))
    places = stored(located(places).groupBy(F.col("lat").alias("_lat"), F.col("long").alias("_long")).agg(F.min(place_id).alias("_id")))
    points = located(positions).select("lat", "long").distinct()
    levels = places.select(F.explode(F.array(*[F.struct(F.lit(e).alias("edge"), *[c.alias(n) for n, c in _cube(F.col("_lat"), F.col("_long"), e).items()]) for e in EDGES])).alias("c")).select("c.*")
    fullest = dict(levels.groupBy("edge", "_x", "_y", "_z").count().groupBy("edge").agg(F.max("count")).collect())  # one row per edge
    found = None
    if fullest:
        first = next((i for i, e in enumerate(EDGES) if fullest[e] <= FULL_CUBE), len(EDGES) - 1)
        around = F.explode(F.sequence(F.lit(-1), F.lit(1)))
        points = stored(points)
        for edge in reversed(EDGES[: first + 1]):
            there = places.withColumns(_cube(F.col("_lat"), F.col("_long"), edge))

            def pairs(points: DataFrame) -> DataFrame:
                near = points.withColumns(_cube(F.col("lat"), F.col("long"), edge))
                for axis in ("_x", "_y", "_z"):
                    near = near.withColumn("_step", around).withColumn(axis, F.col(axis) + F.col("_step"))
                distance = great_circle_km(F.col("lat"), F.col("long"), F.col("_lat"), F.col("_long"))
                return near.join(there, ["_x", "_y", "_z"]).withColumn("distance_km", distance)

            least = least_distances(pairs(points))
            # an edge is a straight line through the sphere, so the way round is a little longer
            least = stored(least.where((F.col("_least") <= edge * EARTH_KM * (1 - 1e-9)) | F.lit(edge == EDGES[0])))
            nearest_ones = pairs(least).where(F.col("distance_km") <= F.col("_least") * (1 + 1e-12))
            sure = stored(nearest_ones.groupBy("lat", "long").agg(F.min(F.struct("distance_km", "_id")).alias("_best")))
            found = sure if found is None else found.unionByName(sure)
            points = stored(points.join(sure, ["lat", "long"], "left_anti"))
            if points.isEmpty():
                break
    if found is None:
        kind = places.schema["_id"].dataType
        return positions.withColumns({place_id: F.lit(None).cast(kind), "distance_km": F.lit(None).cast("double")})
    found = found.select(F.col("lat").alias("_lat"), F.col("long").alias("_long"), F.col("_best._id").alias(place_id), F.col("_best.distance_km"))
    return positions.join(found, (F.col("lat") == F.col("_lat")) & (F.col("long") == F.col("_long")), "left").drop("_lat", "_long")

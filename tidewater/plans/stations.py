"""Station lists of the four programmes: one dimension and key audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.quality import has_text
from tidewater.sources.tables import landed

# (coalition, list table, key, location, town, lat, long)
STATION_LISTS = (
    ("WQP", "wqp_sites", "monitoring_location_identifier", "monitoring_location_name", "county_name", "lat", "lon"),
    ("buzzards", "buzzards_stations", "stn_id", "wqi_area", "town", "latitude", "longitude"),
    ("eyesonthebay", "chesapeake_stations", "station", "station_description", "county_city", "latitude", "longitude"),
    ("ridoh", "ridoh_sites", "ww_station", "site_descr", "town", "lat_dd", "lon_dd"),
)

# (coalition, readings table, readings key, list table, list key)
READING_KEYS = (
    ("WQP", "wqp_results", "monitoring_location_identifier", "wqp_sites", "monitoring_location_identifier"),
    ("buzzards", "buzzards_samples", "stn_id", "buzzards_stations", "stn_id"),
    ("eyesonthebay", "chesapeake_readings", "station", "chesapeake_stations", "station"),
    ("ridoh", "ridoh_readings", "ww_id", "ridoh_sites", "ww_station"),
    ("NWIS", "nwis_daily", "site_no", "nwis_catalog", "site_no"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def station_dimension(spark: SparkSession, root: str) -> DataFrame:
    """All four station lists in the observation metadata columns; identical listings collapse."""
    frames = []
    for coalition, table, key, location, town, lat, long in STATION_LISTS:
        frames.append(
            landed(spark, root, table).select(
                F.col(key).cast("string").alias("stn_id"),
                F.col(location).cast("string").alias("location"),
                F.col(town).cast("string").alias("town"),
                F.col(lat).cast("double").alias("lat"),
                F.col(long).cast("double").alias("long"),
                F.lit(coalition).alias("coalition"),
            )
        )
    return _union(frames).groupBy("stn_id", "location", "town", "lat", "long", "coalition").agg(
        F.count(F.lit(1)).alias("listings")
    )


def unmatched_station_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys used by readings but missing from their programme's station list, with row counts."""
    frames = []
    for coalition, readings, rkey, listing, lkey in READING_KEYS:
        used = (
            landed(spark, root, readings)
            .where(has_text(F.col(rkey)))
            .groupBy(F.col(rkey).alias("stn_id"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        listed = landed(spark, root, listing).select(F.col(lkey).alias("stn_id")).distinct()
        frames.append(
            used.join(listed, "stn_id", "left_anti").select(F.lit(coalition).alias("coalition"), "stn_id", "rows")
        )
    return _union(frames)


def duplicate_station_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys listed more than once, and whether all their listings are identical."""
    frames = []
    for coalition, table, key, *_ in STATION_LISTS:
        t = landed(spark, root, table)
        whole = F.struct(*[F.col(c) for c in t.columns])
        frames.append(
            t.groupBy(F.col(key).alias("stn_id"))
            .agg(F.count(F.lit(1)).alias("listings"), F.count_distinct(whole).alias("_versions"))
            .where(F.col("listings") > 1)
            .select(
                F.lit(coalition).alias("coalition"),
                "stn_id",
                "listings",
                (F.col("_versions") == 1).alias("identical"),
            )
        )
    return _union(frames)


def station_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """The shared station dimension."""
    return station_dimension(spark, root)


def unmatched_station_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Reading keys missing from station lists."""
    return unmatched_station_keys(spark, root)


def duplicate_station_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Station keys listed more than once."""
    return duplicate_station_keys(spark, root)


# Reference SQL (DuckDB) of the jobs above, over the landed tables as views.
STATION_DIMENSION_SQL = """
SELECT stn_id, location, town, lat, long, coalition, count(*) AS listings FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT CAST({key} AS VARCHAR) AS stn_id, CAST({loc} AS VARCHAR) AS location, CAST({town} AS VARCHAR) AS town, "
    f"CAST({lat} AS DOUBLE) AS lat, CAST({lon} AS DOUBLE) AS long, '{coalition}' AS coalition FROM {table}"
    for coalition, table, key, loc, town, lat, lon in STATION_LISTS
) + "\n) GROUP BY ALL"
UNMATCHED_STATION_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{coalition}' AS coalition, {rkey} AS stn_id, count(*) AS rows FROM {readings} "
    f"WHERE {rkey} IS NOT NULL AND {rkey} <> '' AND {rkey} NOT IN (SELECT {lkey} FROM {listing} WHERE {lkey} IS NOT NULL) "
    f"GROUP BY {rkey}"
    for coalition, readings, rkey, listing, lkey in READING_KEYS
)
DUPLICATE_STATION_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{coalition}' AS coalition, {key} AS stn_id, count(*) AS listings, count(DISTINCT t) = 1 AS identical "
    f"FROM (SELECT {key}, {table} AS t FROM {table}) GROUP BY {key} HAVING count(*) > 1"
    for coalition, table, key, *_ in STATION_LISTS
)

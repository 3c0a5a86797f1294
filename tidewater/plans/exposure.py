"""How near each monitoring station lies to treated wastewater."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.nearest import nearest
from tidewater.plans.combined import station_summary_job
from tidewater.plans.permits import wastewater_facilities_job


def nearest_facility(summary: DataFrame, facilities: DataFrame) -> DataFrame:
    """Each placed station with the facility at the least great-circle distance, across state borders."""
    stations = summary.where(F.col("lat").isNotNull() & F.col("long").isNotNull()).select("stn_id", "lat", "long")
    places = facilities.select(F.struct("pgm_sys_id", "primary_name").alias("facility"), F.col("latitude").alias("lat"), F.col("longitude").alias("long"))
    return nearest(stations, places, "facility").select("stn_id", "facility.pgm_sys_id", "facility.primary_name", "distance_km")


def nearest_facility_job(spark: SparkSession, root: str) -> DataFrame:
    """The nearest wastewater facility of every summarised station."""
    return nearest_facility(station_summary_job(spark, root), wastewater_facilities_job(spark, root))

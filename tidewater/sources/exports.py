"""The programmes' own export files into landed tables.

Columns are found by the header of each file, so files of one delivery may
order them differently, add others, or come from different years' layouts.
Files with one header are read together in one scan.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.delimited import NA, text_schema


@dataclass(frozen=True)
class Export:
    """One kind of file: its separator, and for each landed column the header it has there. Columns in ``numbers`` are typed."""

    columns: dict[str, str]
    numbers: dict[str, str]
    sep: str = ","
    lines: bool = False  # whether file name, place in the file and time of arrival are landed too


def _numbers(kind: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, kind)


# Headers as the programmes write them.
EXPORTS = {
    "wqp_results": Export(
        {
            "result_id": "ResultIdentifier",
            "monitoring_location_identifier": "MonitoringLocationIdentifier",
            "activity_start_date": "ActivityStartDate",
            "activity_start_time": "ActivityStartTime.Time",
            "characteristic_name": "CharacteristicName",
            "usgs_pcode": "USGSPCode",
            "result_measure_value": "ResultMeasureValue",
            "result_measure_unit_code": "ResultMeasure.MeasureUnitCode",
            "result_comment_text": "ResultCommentText",
        },
        _numbers("bigint", "result_id"),
        lines=True,
    ),
    "wqp_sites": Export(
        {
            "monitoring_location_identifier": "MonitoringLocationIdentifier",
            "monitoring_location_name": "MonitoringLocationName",
            "monitoring_location_type": "MonitoringLocationTypeName",
            "county_name": "CountyName",
            "state_code": "statecode",
            "huc_eight_digit_code": "HUCEightDigitCode",
            "lat": "lat",
            "lon": "lon",
        },
        _numbers("double", "lat", "lon"),
    ),
    "buzzards_samples": Export(
        {c: c.upper() for c in ("stn_id", "samp_date", "time", "temp_c", "do_mgl", "ph", "sal_field", "totdep_m", "temp_qc", "sal_qc", "do_qc", "ph_qc", "time_qc")},
        _numbers("double", "temp_c", "do_mgl", "ph", "sal_field", "totdep_m") | _numbers("int", "temp_qc", "sal_qc", "do_qc", "ph_qc", "time_qc"),
    ),
    "buzzards_stations": Export(
        {"stn_id": "STN_ID", "wqi_area": "WQI_Area", "town": "Town", "latitude": "LATITUDE", "longitude": "LONGITUDE", "embayment_code": "EMBAYMENT_CODE"},
        _numbers("double", "latitude", "longitude"),
    ),
    "chesapeake_readings": Export(
        {
            "station": "Station",
            "sample_date": "SampleDate",
            "sample_time": "SampleTime",
            "layer": "Layer",
            "parameter": "Parameter",
            "measure_value": "MeasureValue",
            "total_depth": "TotalDepth",
            "latitude": "Latitude",
            "longitude": "Longitude",
        },
        _numbers("double", "measure_value", "total_depth", "latitude", "longitude"),
        sep="\t",
    ),
    "chesapeake_stations": Export(
        {"station": "Station", "station_description": "StationDescription", "county_city": "CountyCity", "latitude": "Latitude", "longitude": "Longitude", "huc8": "HUC8"},
        _numbers("double", "latitude", "longitude"),
        sep="\t",
    ),
    "ridoh_readings": Export(
        {
            "ww_id": "WW.ID",
            "date_of_sample": "Date.of.Sample",
            "time": "Time",
            "parameter": "Parameter..",
            "concentration": "Concentration",
            "qualifier_code": "Qualifier.Code",
            "sample_depth_m": "Sample.Depth.m",
            "sample_comment": "Sample.Comment",
        },
        _numbers("double", "sample_depth_m"),
    ),
    "ridoh_sites": Export(
        {"ww_station": "WW_Station", "site_descr": "Site_DESCR", "town": "Town", "lat_dd": "LAT_DD", "lon_dd": "LON_DD", "watershed": "Watershed"},
        _numbers("double", "lat_dd", "lon_dd"),
    ),
}


def headers(spark: SparkSession, folder: str, export: Export) -> dict[tuple[str, ...], list[str]]:
    """The headers below ``folder`` and the files that have each.

    The header is the first line of a file that names every landed column. The
    search gathers one line per file, like the list of files itself. Files
    without lines are passed over.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(folder)
    lines = lines.select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("at"))
    whole = reduce(lambda a, b: a & b, [F.col("value").contains(name) for name in export.columns.values()])
    found: dict[tuple[str, ...], list[str]] = {}
    for row in lines.groupBy("file").agg(F.min_by("value", F.when(whole, F.col("at"))).alias("header")).collect():
        if row.header is None:
            raise ValueError(f"no header with the columns {', '.join(export.columns.values())} in {row.file}")
        names = tuple(next(csv.reader([row.header.removeprefix("\ufeff")], delimiter=export.sep)))
        found.setdefault(names, []).append(unquote(row.file))
    return found


def read_export(spark: SparkSession, folder: str, export: Export) -> DataFrame:
    """All files below ``folder`` in the layout of the landed table.

    Empty fields and NA are null, quoted or not, and so are fields that a
    short line lacks and numbers that can't be read. Blanks, separators,
    quotes and line breaks within text stay. A file is read by one task, as
    its text may hold line breaks.
    """
    out = None
    for header, files in headers(spark, folder, export).items():
        landed = {name: column for column, name in export.columns.items()}
        names = [landed.pop(name, f"_{i}") for i, name in enumerate(header)]
        reader = spark.read.schema(text_schema(names)).option("header", True).option("sep", export.sep).option("multiLine", True)
        rows = reader.option("escape", '"').csv(files)
        columns = {c: F.when(~F.col(c).isin("", NA), F.col(c)) for c in export.columns}
        columns |= {c: columns[c].try_cast(kind) for c, kind in export.numbers.items()}
        if export.lines:
            columns |= {
                "file_name": F.element_at(F.split(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), "/"), -1),
                "line_no": F.monotonically_increasing_id(),  # rises down a file
                "received_at": F.col("_metadata.file_modification_time").cast("timestamp_ntz"),
            }
        rows = rows.select(*[value.alias(c) for c, value in columns.items()])
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        raise FileNotFoundError(f"no files below {folder}")
    return out


def load_exports(spark: SparkSession, folder: str, root: str, exports: dict[str, Export] | None = None) -> None:
    """Load the files below ``folder/<table>`` into the landed tables below ``root``."""
    for table, export in (exports or EXPORTS).items():
        read_export(spark, f"{folder}/{table}", export).write.parquet(f"{root}/{table}.parquet")

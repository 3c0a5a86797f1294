"""Federal gauge catalogue and daily values: site discovery and retrieval.

The catalogue lists one line per site, service, parameter and statistic.
Discovery keeps sites in requested watersheds whose daily catalogue covers
enough of the four parameters with a recent series; retrieval takes the
current daily values of those sites. Daily values are delivered with
revisions, so the current value of a (site, day, parameter) is the one
received last.

Watershed and site lists are DataFrames joined as semi-joins, so a request
list of any length stays on the cluster.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidewater.codes import (
    NWIS_CATALOG_PARAMETERS,
    NWIS_DAILY_MEAN,
    NWIS_DISCHARGE,
    NWIS_END,
    NWIS_PARAMETER_COLUMNS,
    NWIS_RECENT_END,
    NWIS_REQUEST_CODES,
    NWIS_SEARCH_CODES,
    NWIS_START,
)
from tidewater.functions import midnight
from tidewater.operators.joins import rows_with_keys
from tidewater.operators.reshape import first_per_key, ordered_join
from tidewater.plans.observations import project_observations
from tidewater.plans.sqltext import quoted
from tidewater.sources.tables import FILE_COLUMN, LINE_COLUMN, landed

COALITION = "NWIS"
CATALOG_COLUMNS = (
    "site_no", "station_nm", "huc_cd", "data_type_cd", "parm_cd", "stat_cd", "begin_date",
    "end_date", "count_nu", "loc_web_ds", "dec_lat_va", "dec_long_va",
)
DAILY_KEY = ("site_no", "obs_date", "parm_cd", "stat_cd")


def request_list(spark: SparkSession, codes: Iterable[str], name: str = "huc_cd") -> DataFrame:
    """A request list as a DataFrame: each code once, with its position as ``request``."""
    seen: dict[str, int] = {}
    for code in codes:
        seen.setdefault(code, len(seen))
    return spark.createDataFrame([(c, i) for c, i in seen.items()], f"{name} string, request int")


def watershed_lines(catalog: DataFrame, hucs: DataFrame, parameters=NWIS_CATALOG_PARAMETERS) -> DataFrame:
    """Daily-value catalogue lines of the requested watersheds for the wanted parameters."""
    lines = catalog.where((F.col("data_type_cd") == "dv") & F.col("parm_cd").isin(list(parameters)))
    return rows_with_keys(lines, hucs, "huc_cd", "huc_cd")


def active_sites(
    catalog: DataFrame,
    hucs: DataFrame,
    min_params: int = 3,
    since: str = NWIS_RECENT_END,
    parameters=NWIS_CATALOG_PARAMETERS,
) -> DataFrame:
    """Sites with daily series of at least ``min_params`` parameters, one ending on/after ``since``.

    Per watershed request: the first catalogue line per (site, parameter) in
    table order; ``times`` counts them per site and ``params`` lists them in
    table order, both before the recency filter. Across requests (in list
    order) the first surviving line per site is kept. ``catalog`` needs
    ``_file``/``_line``; ``hucs`` has ``huc_cd`` and ``request``.
    """
    requests = hucs.select("huc_cd", "request").distinct()
    lines = catalog.where((F.col("data_type_cd") == "dv") & F.col("parm_cd").isin(list(parameters)))
    lines = lines.join(requests, "huc_cd", "inner")
    lines = lines.withColumn("_o", F.struct(FILE_COLUMN, LINE_COLUMN))
    firsts = first_per_key(
        lines.select("request", "site_no", "parm_cd", "huc_cd", "station_nm", "begin_date", "end_date",
                     "dec_lat_va", "dec_long_va", "_o"),
        ["request", "site_no", "parm_cd"],
        "_o",
    )
    # A site has at most one first line per wanted parameter, so these
    # windows see at most len(parameters) rows each.
    per_site = Window.partitionBy("request", "site_no")
    counted = firsts.withColumns(
        {
            "times": F.count(F.lit(1)).over(per_site),
            "params": F.array_join(
                F.transform(
                    F.array_sort(F.collect_list(F.struct("_o", "parm_cd")).over(per_site)),
                    lambda p: p["parm_cd"],
                ),
                ", ",
            ),
        }
    )
    surviving = counted.where((F.col("times") >= min_params) & (F.col("end_date") >= F.lit(since).cast("date")))
    ordered = surviving.withColumn("_ro", F.struct("request", "_o"))
    best = first_per_key(ordered.drop("_o", "request"), ["site_no"], "_ro")
    return best.select(
        "site_no", "station_nm", "huc_cd", "parm_cd", "begin_date", "end_date",
        "dec_lat_va", "dec_long_va", "params", F.col("times").cast("bigint").alias("times"),
    )


def site_parameters(catalog: DataFrame, parameters=NWIS_CATALOG_PARAMETERS) -> DataFrame:
    """Per site: how many and which wanted parameters its daily catalogue lists (table order)."""
    lines = catalog.where((F.col("data_type_cd") == "dv") & F.col("parm_cd").isin(list(parameters)))
    firsts = first_per_key(
        lines.select("site_no", "parm_cd", "end_date", F.struct(FILE_COLUMN, LINE_COLUMN).alias("_o")),
        ["site_no", "parm_cd"],
        "_o",
    )
    return firsts.groupBy("site_no").agg(
        F.count(F.lit(1)).alias("times"),
        ordered_join(F.col("parm_cd"), F.col("_o")).alias("params"),
        F.max("end_date").alias("last_end"),
    )


def requested_values(daily: DataFrame, parameters=tuple(NWIS_PARAMETER_COLUMNS), start=NWIS_START, end=NWIS_END) -> Column:
    """Daily-mean rows of the wanted parameters within the inclusive date range."""
    return (
        (F.col("stat_cd") == NWIS_DAILY_MEAN)
        & F.col("parm_cd").isin(list(parameters))
        & F.col("obs_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )


def current_values(daily: DataFrame, key=DAILY_KEY) -> DataFrame:
    """One row per key: value, qualifier and arrival of the latest delivery, and the delivery count."""
    latest = F.max_by(F.struct("value", "qualifier_cd", "received_at"), F.col("received_at"))
    return daily.groupBy(*key).agg(latest.alias("_l"), F.count(F.lit(1)).alias("deliveries")).select(
        *key, "_l.value", "_l.qualifier_cd", "_l.received_at", "deliveries"
    )


def complete_sites(daily: DataFrame, exact_params: int = 3) -> DataFrame:
    """Sites whose daily means 1992-2020 carry exactly ``exact_params`` of the four parameters."""
    rows = daily.where(requested_values(daily))
    per_site = rows.groupBy("site_no").agg(
        F.array_sort(F.collect_set("parm_cd")).alias("_p"),
        F.count_distinct("obs_date").alias("days"),
    )
    return per_site.where(F.size("_p") == exact_params).select(
        "site_no", F.array_join("_p", ", ").alias("params"), "days"
    )


def daily_wide(daily: DataFrame) -> DataFrame:
    """Current daily means reshaped to one row per site and day, one column per parameter.

    One aggregation per (site, day): each parameter's value is the one with
    the latest arrival among that parameter's rows.
    """
    rows = daily.where(F.col("stat_cd") == NWIS_DAILY_MEAN)
    wide = {
        "temp": "00010", "do": "00300", "ph": "00400", "sal": "00480", "discharge": NWIS_DISCHARGE,
    }
    return rows.groupBy("site_no", "obs_date").agg(
        *[F.max_by("value", F.when(F.col("parm_cd") == p, F.col("received_at"))).alias(c) for c, p in wide.items()],
        F.size(F.collect_set("parm_cd")).cast("bigint").alias("params"),
    )


def revisions(daily: DataFrame) -> DataFrame:
    """Per site and parameter: revised keys, the largest change, and revisions of provisional values."""
    per_key = daily.groupBy(*DAILY_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min_by("value", F.col("received_at")).alias("_first"),
        F.min_by(F.col("qualifier_cd") == "P", F.col("received_at")).alias("_provisional"),
        F.max_by("value", F.col("received_at")).alias("_current"),
    ).where(F.col("_rows") > 1)
    change = F.abs(F.col("_current") - F.col("_first"))
    return per_key.groupBy("site_no", "parm_cd").agg(
        F.count(F.lit(1)).alias("revised_days"),
        F.max(change).alias("max_change"),
        F.count(F.when(F.col("_provisional"), 1)).alias("provisional_first"),
    )


def readings_for_sites(
    daily: DataFrame,
    sites: DataFrame,
    parameters=NWIS_REQUEST_CODES,
    start: str = NWIS_START,
    end: str = NWIS_END,
) -> DataFrame:
    """Current daily means of the chosen sites and parameters within the inclusive range."""
    rows = daily.where(requested_values(daily, parameters, start, end))
    rows = rows_with_keys(rows, sites, "site_no", "site_no")
    current = current_values(rows, ("site_no", "obs_date", "parm_cd"))
    return current.select("site_no", "obs_date", "parm_cd", "value", "qualifier_cd", "received_at")


def curate_nwis(
    daily: DataFrame,
    sites: DataFrame,
    exact_params: int = 3,
    start: str = NWIS_START,
    end: str = NWIS_END,
) -> DataFrame:
    """Daily means of active sites with exactly ``exact_params`` parameters, as observations.

    ``sites`` is the output of :func:`active_sites`. Salinity is not carried
    (the retrieval keeps temperature, oxygen and pH).
    """
    rows = rows_with_keys(daily.where(requested_values(daily, start=start, end=end)), sites, "site_no", "site_no")
    columns = {"TEMP": "00010", "DO": "00300", "PH": "00400"}
    per_day = rows.groupBy("site_no", "obs_date").agg(
        *[F.max_by("value", F.when(F.col("parm_cd") == p, F.col("received_at"))).alias(c) for c, p in columns.items()]
    )
    coverage = rows.groupBy("site_no").agg(F.size(F.collect_set("parm_cd")).alias("_n")).where(F.col("_n") == exact_params)
    kept = per_day.join(coverage.select("site_no"), "site_no", "inner").join(
        sites.select("site_no", "station_nm", "dec_lat_va", "dec_long_va"), "site_no", "left"
    )
    out = {
        "stn_id": F.col("site_no"),
        "location": F.col("station_nm"),
        "lat": F.col("dec_lat_va"),
        "long": F.col("dec_long_va"),
        "date": F.col("obs_date"),
        "timestamp": midnight(F.col("obs_date")),
        **{c: F.col(c) for c in columns},
    }
    return project_observations(kept, out, COALITION)


def search_parameters(codes_table: DataFrame, codes=NWIS_SEARCH_CODES, pattern: str = "", source: str = "NWIS") -> DataFrame:
    """Dictionary lines of ``source`` whose code is listed or whose name contains ``pattern`` (any case)."""
    name = F.col("parameter_nm")
    by_name = F.coalesce(F.lower(name).contains(pattern.lower()), F.lit(False))
    return codes_table.where((F.col("source") == source) & (F.col("parameter_cd").isin(list(codes)) | by_name))


def watersheds_in_regions(catalog: DataFrame, regions=("01", "02")) -> DataFrame:
    """Every watershed code of the catalogue in the given two-digit regions, requested in code order.

    Regions '01' and '02' are New England and the Mid-Atlantic.
    """
    in_region = F.substring(F.col("huc_cd"), 1, 2).isin(list(regions))
    return catalog.select("huc_cd").where(in_region).distinct().withColumn("request", F.col("huc_cd"))


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return landed(spark, root, "nwis_catalog", ordered=True)


def nwis_sites_in_watersheds_job(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue lines of the New England and Mid-Atlantic watersheds ('01', '02')."""
    catalog = landed(spark, root, "nwis_catalog")
    return watershed_lines(catalog, watersheds_in_regions(catalog)).select(*CATALOG_COLUMNS)


def active_sites_job(spark: SparkSession, root: str) -> DataFrame:
    """Active gauge sites of the New England and Mid-Atlantic watersheds."""
    catalog = _catalog(spark, root)
    return active_sites(catalog, watersheds_in_regions(catalog))


def nwis_site_parameters_job(spark: SparkSession, root: str) -> DataFrame:
    """Wanted parameters listed per gauge site."""
    return site_parameters(_catalog(spark, root))


def nwis_complete_sites_job(spark: SparkSession, root: str) -> DataFrame:
    """Gauge sites whose 1992-2020 daily means cover exactly three parameters."""
    return complete_sites(landed(spark, root, "nwis_daily"))


def nwis_daily_wide_job(spark: SparkSession, root: str) -> DataFrame:
    """Current daily means, one row per site and day."""
    return daily_wide(landed(spark, root, "nwis_daily"))


def nwis_revisions_job(spark: SparkSession, root: str) -> DataFrame:
    """Audit of revised daily values."""
    return revisions(landed(spark, root, "nwis_daily"))


def readings_for_sites_job(spark: SparkSession, root: str) -> DataFrame:
    """Current daily means of the active sites, 1992-01-01 to 2020-01-01."""
    catalog = _catalog(spark, root)
    sites = active_sites(catalog, watersheds_in_regions(catalog))
    return readings_for_sites(landed(spark, root, "nwis_daily"), sites)


def curate_nwis_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily gauge observations of complete active sites."""
    catalog = _catalog(spark, root)
    sites = active_sites(catalog, watersheds_in_regions(catalog))
    return curate_nwis(landed(spark, root, "nwis_daily"), sites)


def search_parameters_job(spark: SparkSession, root: str) -> DataFrame:
    """Gauge dictionary lines for the default code list."""
    return search_parameters(landed(spark, root, "parameter_codes"))


# Reference SQL (DuckDB) of the jobs above, over the landed tables as views.
_WANTED_LINES = f"data_type_cd = 'dv' AND parm_cd IN ({quoted(NWIS_CATALOG_PARAMETERS)})"
_REGIONS = "substr(huc_cd, 1, 2) IN ('01', '02')"
_REQUESTED = (
    f"stat_cd = '{NWIS_DAILY_MEAN}' AND parm_cd IN ({quoted(NWIS_PARAMETER_COLUMNS)}) "
    f"AND obs_date BETWEEN DATE '{NWIS_START}' AND DATE '{NWIS_END}'"
)
NWIS_SITES_IN_WATERSHEDS_SQL = f"SELECT * FROM nwis_catalog WHERE {_REGIONS} AND {_WANTED_LINES}"
NWIS_DAILY_WIDE_SQL = f"""
SELECT site_no, obs_date,
       arg_max_null(value, received_at) FILTER (WHERE parm_cd = '00010') AS temp,
       arg_max_null(value, received_at) FILTER (WHERE parm_cd = '00300') AS do,
       arg_max_null(value, received_at) FILTER (WHERE parm_cd = '00400') AS ph,
       arg_max_null(value, received_at) FILTER (WHERE parm_cd = '00480') AS sal,
       arg_max_null(value, received_at) FILTER (WHERE parm_cd = '{NWIS_DISCHARGE}') AS discharge,
       count(DISTINCT parm_cd) AS params
FROM nwis_daily WHERE stat_cd = '{NWIS_DAILY_MEAN}' GROUP BY site_no, obs_date
"""
NWIS_COMPLETE_SITES_SQL = f"""
SELECT site_no, string_agg(DISTINCT parm_cd, ', ' ORDER BY parm_cd) AS params, count(DISTINCT obs_date) AS days
FROM nwis_daily WHERE {_REQUESTED} GROUP BY site_no HAVING count(DISTINCT parm_cd) = 3
"""
NWIS_REVISIONS_SQL = """
WITH k AS (
    SELECT site_no, parm_cd, count(*) AS n,
           arg_min_null(value, received_at) AS first_value, arg_max_null(value, received_at) AS current_value,
           arg_min_null(qualifier_cd, received_at) AS first_qualifier
    FROM nwis_daily GROUP BY site_no, obs_date, parm_cd, stat_cd)
SELECT site_no, parm_cd, count(*) AS revised_days, max(abs(current_value - first_value)) AS max_change,
       count(*) FILTER (WHERE first_qualifier = 'P') AS provisional_first
FROM k WHERE n > 1 GROUP BY site_no, parm_cd
"""
SEARCH_PARAMETERS_SQL = f"""
SELECT * FROM parameter_codes
WHERE source = 'NWIS' AND (parameter_cd IN ({quoted(NWIS_SEARCH_CODES)}) OR coalesce(contains(lower(parameter_nm), ''), false))
"""

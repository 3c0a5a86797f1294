"""The combined observation table and the reports built on it.

The four curated sources are unioned by name in a fixed source order; each
row keeps an ``_ord`` key (source rank, first raw line, station listing) so
first-row rules give the same answer however Spark partitions the rows.
The published table is Parquet partitioned by coalition and year. A refresh
of some coalitions replaces only theirs, and readers switch to it at once.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.codes import BUZZARDS_QC_COLUMNS, BUZZARDS_REJECT_QC
from tidewater.operators.order import top_k
from tidewater.operators.quality import accepted_unit, has_text, is_one_of, none_flagged
from tidewater.plans import buzzards, chesapeake, ridoh, wqp
from tidewater.plans.observations import drop_order
from tidewater.plans.summary import landed_extra_sites, station_catalog, station_summary
from tidewater.schemas import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, ORDER_COLUMN, READING_COLUMNS
from tidewater.session import fresh_path
from tidewater.streaming.merge import read_batches
from tidewater.sources.delimited import read_delimited, write_delimited
from tidewater.sources.tables import landed

VERSION_SCHEMA = "version long, coalition string, folder string"
_STORED = ", ".join(
    [f"`{f.name}` {f.dataType.simpleString()}" for f in OBSERVATION_SCHEMA.fields if f.name != "coalition"]
    + [f"{ORDER_COLUMN} struct<source: int, file: string, line: bigint, dim_file: string, dim_line: bigint>"]
)


def combine(*curated: DataFrame) -> DataFrame:
    """Bag union by column name; nothing merged or dropped."""
    out = curated[0]
    for df in curated[1:]:
        out = out.unionByName(df)
    return out


def combined(spark: SparkSession, root: str) -> DataFrame:
    """Portal, bay, coalition and health-department observations, with ``_ord``."""
    return combine(
        wqp.curated_wqp(spark, root),
        chesapeake.curated_chesapeake(spark, root),
        buzzards.curated_buzzards(spark, root),
        ridoh.curated_ridoh(spark, root),
    )


def publish_observations(observations: DataFrame, path: str, recurated: Sequence[str] = ()) -> None:
    """Write observations partitioned by coalition and year as the new version of the table at ``path``.

    The coalitions in ``recurated``, and all that the frame holds, are replaced
    as a whole, even by nothing; the others stay. Data goes to a new folder,
    and one small file then names the folder of each coalition. Readers see
    the old version whole until that file is there, also if the run fails
    before. Folders that no version needs are left for the table's owner to
    retire. Publish one refresh at a time.

    ``_ord`` is stored so the source order stays recoverable for first-row
    rules. Rows are rebalanced on the partition columns, so each task writes
    few folders, and AQE splits a coalition-year that holds far more rows than
    the others.
    """
    spark = observations.sparkSession
    folder = f"data/{uuid.uuid4().hex}"
    rows = observations.withColumn("year", F.year("date")).hint("rebalance", "coalition", "year")
    rows.write.partitionBy("coalition", "year").parquet(f"{path}/{folder}")
    version, folders = _current(spark, path)
    folders = {c: f for c, f in folders.items() if c not in recurated}
    if held := observations_in(spark, f"{path}/{folder}"):
        folders |= dict.fromkeys(held, folder)
    entries = [(version + 1, c, f) for c, f in folders.items()] or [(version + 1, None, None)]
    spark.createDataFrame(entries, VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/versions")


def observations_in(spark: SparkSession, folder: str) -> list[str]:
    """The coalitions with rows in one data folder: a handful, from the folder names."""
    rows = spark.read.schema(f"{_STORED}, coalition string, year int").parquet(folder)
    return [r.coalition for r in rows.select("coalition").distinct().collect()]


def _current(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """The number of the current version and the data folder of each coalition; 0 before the first."""
    entries = read_batches(spark, f"{path}/versions")
    if entries is None:
        return 0, {}
    latest = entries.where(F.col("version") == entries.agg(F.max("version")).first()[0]).collect()
    return latest[0].version, {r.coalition: r.folder for r in latest if r.coalition}


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a published observation table, with ``_ord``, in the 13-column layout."""
    version, folders = _current(spark, path)
    if not version:
        raise FileNotFoundError(f"no observations are published at {path}")
    out = spark.createDataFrame([], f"{_STORED}, coalition string").select(*OBSERVATION_COLUMNS, ORDER_COLUMN)
    for folder in sorted(set(folders.values())):
        rows = spark.read.schema(f"{_STORED}, coalition string, year int").parquet(f"{path}/{folder}")
        wanted = [c for c, f in folders.items() if f == folder]
        out = out.unionByName(rows.where(F.col("coalition").isin(wanted)).select(*OBSERVATION_COLUMNS, ORDER_COLUMN))
    return out


def combined_observations_job(spark: SparkSession, root: str) -> DataFrame:
    """Curate the four sources, publish the combined table and its text export, read it back."""
    target = fresh_path(spark, "combined_observations")
    obs = combined(spark, root)
    publish_observations(obs, f"{target}/table")
    published = read_observations(spark, f"{target}/table")
    write_delimited(drop_order(published), f"{target}/export", sep="\t")
    return drop_order(published)


def export_combined_tsv_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the combined table as a tab-separated export and return it read back as text."""
    target = fresh_path(spark, "combined_export")
    write_delimited(drop_order(combined(spark, root)), target, sep="\t")
    return read_delimited(spark, target, columns=OBSERVATION_COLUMNS, sep="\t", na_strings=(), multi_line=True)


def station_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Station summaries over the combined table."""
    return station_summary(combined(spark, root))


def station_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """Station summaries with the hand-listed sites appended."""
    return station_catalog(station_summary_job(spark, root), landed_extra_sites(spark, root))


def top_stations(observations: DataFrame, k: int = 4) -> DataFrame:
    """The ``k`` stations with most rows; ties to the smaller id, a null id ranking last among equals."""
    counts = observations.groupBy("stn_id").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, F.col("n").desc(), F.col("stn_id").asc_nulls_last())


def top_stations_job(spark: SparkSession, root: str) -> DataFrame:
    """The four busiest portal stations at site-day grain."""
    return top_stations(wqp.curated_wqp_daily(spark, root))


def rows_per_source(observations: DataFrame) -> DataFrame:
    """Rows and distinct stations per coalition."""
    return observations.groupBy("coalition").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("stn_id").alias("stations")
    )


def coalition_overview(observations: DataFrame) -> DataFrame:
    """Per coalition: stations, rows, sampling period and unrounded means of each reading."""
    return observations.groupBy("coalition").agg(
        F.count_distinct("stn_id").alias("stations"),
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("begin_date"),
        F.max("date").alias("end_date"),
        *[F.avg(c).alias(f"mean_{c.lower()}") for c in READING_COLUMNS],
    )


def station_year_coverage(observations: DataFrame) -> DataFrame:
    """Per coalition, station and year: rows and how many hold each reading."""
    return observations.groupBy("coalition", "stn_id", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(c).alias(f"n_{c.lower()}") for c in READING_COLUMNS],
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def shared_station_ids(observations: DataFrame) -> DataFrame:
    """Station ids used by more than one coalition (merged by the station summary)."""
    per_pair = observations.where(F.col("stn_id").isNotNull()).groupBy("stn_id", "coalition").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return per_pair.groupBy("stn_id").agg(
        F.count(F.lit(1)).alias("coalitions"),
        F.array_join(F.array_sort(F.collect_list("coalition")), ", ").alias("names"),
        F.sum("_rows").alias("rows"),
    ).where(F.col("coalitions") >= 2)


def reading_quantiles(observations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each reading per coalition.

    ``percentile_approx`` keeps a mergeable sketch per group, so the hot
    coalition is combined map-side; the rank error is at most 1/``accuracy``.
    """
    long = observations.select("coalition", *READING_COLUMNS).unpivot(
        ["coalition"], list(READING_COLUMNS), "reading", "value"
    ).where(F.col("value").isNotNull())
    return long.groupBy("coalition", "reading").agg(
        F.count(F.lit(1)).alias("values"),
        F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy).alias("_q"),
    ).select("coalition", "reading", "values", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p05", "p50", "p95"))])


def station_counts(observations: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct stations per coalition and year from a mergeable HLL sketch, plus exact rows.

    The sketch counts small groups exactly and large ones within about 1%,
    and can be stored and merged across refreshes.
    """
    return observations.groupBy("coalition", F.year("date").alias("year")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("stn_id", lg_config_k)).alias("stations"),
        F.count(F.lit(1)).alias("rows"),
    )


def _count_kept(df: DataFrame, coalition: str, kept) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows_read"), F.count(F.when(kept, 1)).alias("rows_kept")).select(
        F.lit(coalition).alias("coalition"),
        "rows_read",
        "rows_kept",
        (F.col("rows_read") - F.col("rows_kept")).alias("rows_dropped"),
    )


def qc_rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per coalition: rows read, rows passing its screening rules, rows dropped."""
    w = landed(spark, root, "wqp_results")
    wqp_kept = wqp.wanted_lines() & accepted_unit(F.col("result_measure_unit_code"), wqp.WQP_REJECTED_UNITS)
    b = landed(spark, root, "buzzards_samples")
    b_kept = has_text(F.col("stn_id")) & none_flagged([F.col(c) for c in BUZZARDS_QC_COLUMNS], BUZZARDS_REJECT_QC)
    c = landed(spark, root, "chesapeake_readings")
    r = ridoh.typed_readings(landed(spark, root, "ridoh_readings"))
    return combine(
        _count_kept(w, "WQP", wqp_kept),
        _count_kept(b, "buzzards", b_kept),
        _count_kept(c, "eyesonthebay", chesapeake.surface()),
        _count_kept(r, "ridoh", ridoh.kept_reading()),
    )


def rows_per_source_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows and stations per coalition of the combined table."""
    return rows_per_source(combined(spark, root))


def coalition_overview_job(spark: SparkSession, root: str) -> DataFrame:
    """Stations, rows, sampling period and mean readings per coalition."""
    return coalition_overview(combined(spark, root))


def station_year_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Coverage per coalition, station and year."""
    return station_year_coverage(combined(spark, root))


def shared_station_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Station ids used by more than one coalition."""
    return shared_station_ids(combined(spark, root))


def approx_reading_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each reading per coalition."""
    return reading_quantiles(combined(spark, root))


def approx_station_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stations (sketch) and rows per coalition and year."""
    return station_counts(combined(spark, root))


def qc_rejection_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, kept and dropped by each programme's screening."""
    return qc_rejection_summary(spark, root)


# Reference SQL (DuckDB) of the jobs above, over the landed tables as views.
COMBINED_OBSERVATIONS_SQL = "\nUNION ALL\n".join(
    f"({sql})" for sql in (wqp.CURATE_WQP_SQL, chesapeake.CURATE_CHESAPEAKE_SQL, buzzards.CURATE_BUZZARDS_SQL, ridoh.CURATE_RIDOH_SQL)
)
TOP_STATIONS_SQL = f"""
SELECT stn_id, count(*) AS n FROM ({wqp.CURATE_WQP_DAILY_SQL}) GROUP BY stn_id ORDER BY n DESC, stn_id ASC NULLS LAST LIMIT 4
"""
ROWS_PER_SOURCE_SQL = f"""
SELECT coalition, count(*) AS rows, count(DISTINCT stn_id) AS stations FROM ({COMBINED_OBSERVATIONS_SQL}) GROUP BY coalition
"""
COALITION_OVERVIEW_SQL = f"""
SELECT coalition, count(DISTINCT stn_id) AS stations, count(*) AS rows, min(date) AS begin_date, max(date) AS end_date,
       avg("TEMP") AS mean_temp, avg("DO") AS mean_do, avg("PH") AS mean_ph, avg("SAL") AS mean_sal
FROM ({COMBINED_OBSERVATIONS_SQL}) GROUP BY coalition
"""
STATION_YEAR_COVERAGE_SQL = f"""
SELECT coalition, stn_id, CAST(year(date) AS INTEGER) AS year, count(*) AS rows, count("TEMP") AS n_temp, count("DO") AS n_do,
       count("PH") AS n_ph, count("SAL") AS n_sal, min(date) AS first_date, max(date) AS last_date
FROM ({COMBINED_OBSERVATIONS_SQL}) GROUP BY ALL
"""
SHARED_STATION_IDS_SQL = f"""
SELECT stn_id, count(DISTINCT coalition) AS coalitions, string_agg(DISTINCT coalition, ', ' ORDER BY coalition) AS names,
       count(*) AS rows
FROM ({COMBINED_OBSERVATIONS_SQL}) WHERE stn_id IS NOT NULL GROUP BY stn_id HAVING count(DISTINCT coalition) >= 2
"""
APPROX_STATION_COUNTS_SQL = f"""
SELECT coalition, CAST(year(date) AS INTEGER) AS year, count(DISTINCT stn_id) AS stations, count(*) AS rows
FROM ({COMBINED_OBSERVATIONS_SQL}) GROUP BY ALL
"""
QC_REJECTION_SUMMARY_SQL = f"""
SELECT coalition, rows_read, rows_kept, rows_read - rows_kept AS rows_dropped FROM (
    SELECT 'WQP' AS coalition, count(*) AS rows_read,
           count(*) FILTER (WHERE {wqp._WANTED} AND {wqp._UNIT_OK}) AS rows_kept FROM wqp_results
    UNION ALL
    SELECT 'buzzards', count(*), count(*) FILTER (WHERE stn_id IS NOT NULL AND stn_id <> '' AND {buzzards._screen_sql(False)})
    FROM buzzards_samples
    UNION ALL
    SELECT 'eyesonthebay', count(*), count(*) FILTER (WHERE layer = 'S ') FROM chesapeake_readings
    UNION ALL
    SELECT 'ridoh', count(*), count(*) FILTER (WHERE kept) FROM ({ridoh._READINGS_SQL}))
"""

"""Plan shape: pruned scans, pushed filters, no cartesian products, no Python in the curation."""

import contextlib
import io
import re

import pytest

from tidewater.operators.nearest import least_distances
from tidewater.plans import combined, nwis, ridoh, wqp

from tests.conftest import data_dir


def plan(df):
    """The formatted physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [combined.station_summary_job, combined.combined_observations_job, nwis.curate_nwis_job, nwis.active_sites_job,
      wqp.curate_wqp_filled_job],
)
def test_no_cartesian_or_python(spark, job):
    text = plan(job(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text and "MapInPandas" not in text


def test_filters_and_columns_reach_the_scan(spark):
    text = plan(wqp.curate_wqp_job(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(file_name), StringContains(file_name,WQP)" in text
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("result_comment_text" not in line for line in scans)


def test_health_department_curation_is_one_shuffle(spark):
    text = plan(ridoh.curate_ridoh_job(spark, data_dir("sf0.001")))
    # One exchange for the per-station-day aggregate; the site list goes by broadcast.
    shuffles = [line for line in text.splitlines() if re.match(r"^\(\d+\) Exchange", line)]
    assert len(shuffles) == 1


def test_distances_are_compared_without_sorting(spark):
    pairs = spark.createDataFrame([(1.0, 2.0, 3.0, "p")], "lat double, long double, distance_km double, _id string")
    text = plan(least_distances(pairs))
    assert "HashAggregate" in text and "SortAggregate" not in text and "_id" not in text.split("HashAggregate")[-1]


@pytest.mark.parametrize("job", [combined.station_catalog_job, combined.station_summary_job])
def test_summary_rows_are_spread_before_they_are_sorted(spark, job):
    text = plan(job(spark, data_dir("sf0.001")))
    tree = text.split("\n\n")[0]
    assert tree.index("SortAggregate") < tree.index("Union", tree.index("SortAggregate")) and "REBALANCE_PARTITIONS" in text


def test_distinct_lines_are_spread_before_they_are_compared(spark):
    text = plan(wqp.wqp_distinct_results_job(spark, data_dir("sf0.001")))
    steps = re.findall(r"^\(\d+\) (\w+)", text, re.M)
    assert steps.index("Exchange") < steps.index("HashAggregate") and steps.count("Exchange") == 1


@pytest.mark.parametrize("job", [wqp.curate_wqp_job, ridoh.curate_ridoh_job])
def test_lines_are_dealt_by_group_before_they_are_added_up(spark, job):
    text = plan(job(spark, data_dir("sf0.001")))
    steps = re.findall(r"^\(\d+\) (\w+)", text, re.M)
    assert "REPARTITION_BY_NUM" in text and steps.index("Exchange") < min(i for i, s in enumerate(steps) if s.endswith("Aggregate"))


@pytest.mark.parametrize("job", [combined.station_summary_job, combined.station_catalog_job])
def test_summaries_take_dealt_lines_of_both_large_sources(spark, job):
    assert plan(job(spark, data_dir("sf0.001"))).count("REPARTITION_BY_NUM") >= 2

"""Physical plans: no Python in batch operators, no single-partition windows,
partial top-1 before the shuffle, and time filters reaching the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from sensorlake.plans import catalog_jobs, ingest_jobs, reads
from sensorlake.session import new_work_dir
from sensorlake.sources import storage
from sensorlake.operators import timeseries
from sensorlake.sources.tables import read_table

BATCH_JOBS = [reads.latest_decoded, reads.sample_4h, reads.decode_long, reads.retain_tiered,
              reads.daily_average_decoded, ingest_jobs.route_messages, ingest_jobs.rate_limit,
              ingest_jobs.poll_run_summary, catalog_jobs.parse_logs,
              catalog_jobs.host_health_report, catalog_jobs.check_constraints]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_batch_plans_stay_in_the_jvm(spark, sf_small, job):
    plan = plan_of(job(spark, sf_small))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                        "MapInPandas"):
        assert python_node not in plan
    assert "SinglePartition" not in plan


def test_newest_per_device_limits_before_the_shuffle(spark, sf_small):
    plan = plan_of(reads.latest_readings(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def test_time_filters_reach_the_scan(spark, sf_small):
    plan = plan_of(reads.device_history(spark, sf_small))
    assert "GreaterThanOrEqual(ts,2026-02-28T00:00)" in plan


def test_store_queries_prune_date_partitions(spark, sf_small):
    work = new_work_dir(spark, "test-plans")
    storage.write_readings_store(read_table(spark, sf_small, "readings"), f"{work}/readings")
    store = storage.open_store(spark, f"{work}/readings")
    plan = plan_of(timeseries.device_history(store, read_table(spark, sf_small, "devices"),
                                             "2026-03-01 00:00:00"))
    assert "PartitionFilters: [isnotnull(reading_date" in plan
    assert "reading_date" in plan.split("PartitionFilters:")[1].split("\n")[0]

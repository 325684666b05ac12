"""Reports over logs that are laid out by hour open only the hours they need."""

import datetime as dt
import os
import re
import tempfile

import pytest

from quoteflow import schemas
from quoteflow.plans import batch, jobs
from quoteflow.sources import hourly


@pytest.fixture(scope="module")
def folders(spark, data_root):
    small, laid_out = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="hourly-")
    jobs.lay_out_logs_by_hour(spark, small, laid_out)
    for name in os.listdir(small):
        if not os.path.exists(os.path.join(laid_out, name)):
            os.symlink(os.path.join(small, name), os.path.join(laid_out, name))
    return small, laid_out


@pytest.mark.parametrize(
    "report",
    [batch.orders_per_minute_last_hour, batch.budgets_per_minute_last_hour, batch.products_out_of_stock_last_hour, batch.regions_most_orders_last_hour],
)
def test_last_hour_reports_open_two_hours(spark, folders, report):
    small, laid_out = folders
    frame = report(spark, laid_out)
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*utc_hour", plan)
    assert list(map(tuple, frame.collect())) == list(map(tuple, report(spark, small).collect()))


@pytest.mark.parametrize("job", [batch.orders_by_region, batch.store_info, batch.allocate_stock, jobs.log_quality_summary])
def test_other_jobs_read_all_hours(spark, folders, job):
    small, laid_out = folders
    assert sorted(map(str, job(spark, laid_out).collect())) == sorted(map(str, job(spark, small).collect()))


def test_rows_on_the_edges_of_a_range(spark):
    folder = tempfile.mkdtemp(prefix="edges-")
    noon = dt.datetime(2024, 3, 4, 12, 0, tzinfo=dt.timezone.utc)
    tick = dt.timedelta(microseconds=1)
    # Made-up orders around both ends of the hour, some before 1970.
    for as_of in (noon, dt.datetime(1969, 12, 31, 23, 0, tzinfo=dt.timezone.utc)):
        start = as_of - dt.timedelta(hours=1)
        times = [start - tick, start, start + tick, as_of - tick, as_of, as_of + tick]
        rows = [(i, 1, 1, 1, 1, t, True) for i, t in enumerate(times)] + [(9, 1, 1, 1, 1, None, True)]
        hourly.write_by_hour(spark.createDataFrame(rows, schemas.ORDER_LOG), f"{folder}/{as_of.year}/order_log.parquet")
        found = hourly.read_recent(spark, f"{folder}/{as_of.year}", "order_log", as_of, dt.timedelta(hours=1)).collect()
        assert sorted(r["order_id"] for r in found) == [2, 3, 4]
        assert hourly.read_recent(spark, f"{folder}/{as_of.year}", "order_log", as_of, None).count() == 7

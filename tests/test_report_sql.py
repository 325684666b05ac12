"""The Spark SQL reports over registered views equal the DataFrame reports."""

import datetime as dt
import os
import tempfile

import pytest

from quoteflow import schemas
from quoteflow.functions.columns import epoch_micros, format_date, format_instant
from quoteflow.plans import batch
from quoteflow.plans.report_sql import REPORT_SQL, region_overview, run_report_sql


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def sql_reports(spark, folder):
    return run_report_sql(spark, folder)


@pytest.mark.parametrize(
    "name",
    [
        "orders_per_minute_last_hour",
        "budgets_per_minute_last_hour",
        "store_info",
        "products_out_of_stock_last_hour",
        "regions_most_orders_last_hour",
    ],
)
def test_sql_report_equals_dataframe_report(spark, folder, sql_reports, name):
    got = [tuple(r) for r in sql_reports[name].collect()]
    want = [tuple(r) for r in getattr(batch, name)(spark, folder).collect()]
    if name == "store_info":
        got, want = sorted(got), sorted(want)
    assert got == want


def test_reports_run_on_the_region_views(spark, folder):
    region_overview(spark, folder)
    upper = epoch_micros(batch.REPORT_AS_OF)
    for name, sql in REPORT_SQL.items():
        got = spark.sql(sql.format(lower=upper - 3_600_000_000, upper=upper)).collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, getattr(batch, name)(spark, folder).collect()))


def test_format_instant_matches_the_log_layout(spark):
    t = dt.datetime(2024, 3, 4, 9, 5, 7, 42, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(t, dt.date(1990, 1, 2))], "t timestamp, d date")
    row = df.select(format_instant("t"), format_date("d")).collect()[0]
    assert tuple(row) == ("2024-03-04 09:05:07.000042", "1990-01-02")

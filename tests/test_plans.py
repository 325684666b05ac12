"""The physical plans have the shape meant for large inputs."""

import contextlib
import io
import os
import re

import pytest

from quoteflow.plans import batch
from quoteflow.plans.report_sql import run_report_sql
from quoteflow.sources.hourly import read_recent
from quoteflow.sources.tables import read_table


def plan_text(df):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


REPORT_JOBS = [
    "orders_per_minute_last_hour",
    "budgets_per_minute_last_hour",
    "store_info",
    "products_out_of_stock_last_hour",
    "regions_most_orders_last_hour",
    "store_gaps",
    "orders_by_region",
    "assign_order_ids",
    "price_breakdown",
]


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_no_cartesian_product_and_no_python(spark, folder, name):
    text = plan_text(getattr(batch, name)(spark, folder))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    for python_node in ("MapInPandas", "FlatMapGroupsInPandas", "ArrowEvalPython", "BatchEvalPython"):
        assert python_node not in text


def test_time_filter_reaches_the_scan(spark, folder):
    text = plan_text(batch.orders_per_minute_last_hour(spark, folder))
    scan = [line for line in text.splitlines() if "PushedFilters" in line]
    assert scan and "registration_time" in scan[0]


def test_only_needed_columns_are_read(spark, folder):
    text = plan_text(batch.products_out_of_stock_last_hour(spark, folder))
    schema_lines = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema_lines and all("dob" not in line for line in schema_lines)


def test_window_over_logs_is_partitioned(spark, folder):
    text = plan_text(batch.store_gaps(spark, folder))
    assert "SinglePartition" not in text


def test_top_k_is_bounded(spark, folder):
    assert "TakeOrderedAndProject" in plan_text(batch.regions_most_orders_all_time(spark, folder))


def test_order_processing_shuffles_orders_once(spark, folder):
    text = plan_text(batch.processed_budget_log(spark, folder))
    physical = text.split("\n\n")[0]
    # The one shuffle, by product and time, is behind the checkpoint that the fold reads.
    assert "SortMergeJoin" not in physical
    assert not re.findall(r"\bExchange \(", physical)
    assert physical.count("MapInPandas") == 1
    # One join for the start stocks, and one each for consumers, stores, products and distances.
    assert physical.count("BroadcastHashJoin") == 5


def test_order_dashboard_reads_one_log(spark, folder, monkeypatch):
    from quoteflow.plans import jobs

    read = []
    monkeypatch.setattr(batch, "read_table", lambda s, d, name: read.append(name) or read_table(s, d, name))
    monkeypatch.setattr(batch, "read_recent", lambda s, d, name, *time: read.append(name) or read_recent(s, d, name, *time))
    jobs.dashboard_order_series(spark, folder).collect()
    assert set(read) == {"order_log"}


def test_sql_time_filter_reaches_the_scan(spark, folder):
    text = plan_text(run_report_sql(spark, folder)["orders_per_minute_last_hour"])
    scan = [line for line in text.splitlines() if "PushedFilters" in line]
    assert scan and "GreaterThan(registration_time" in scan[0]

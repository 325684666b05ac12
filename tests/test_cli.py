"""The command line runs a job by name and writes its result."""

import datetime as dt
import os
import tempfile

import pytest

from quoteflow import schemas
from quoteflow.__main__ import find_job, main
from quoteflow.plans import batch


def test_find_job_by_name():
    assert find_job("store_info") is batch.store_info
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_command_line_writes_the_result(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "counts")
    main(["orders_per_minute_last_hour", folder, "--out", out, "--as-of", "2024-03-10T12:00:00"])
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in batch.orders_per_minute_last_hour(spark, folder).collect())


def test_command_line_reports_on_the_last_hour_from_now(spark, data_root):
    t = dt.datetime.now(dt.timezone.utc) - dt.timedelta(minutes=20)
    folder = tempfile.mkdtemp(prefix="cli-now-")
    # Made-up orders: one of this hour, one of yesterday.
    rows = [(1, 1, 1, 1, 1, t, True), (2, 1, 1, 1, 1, t - dt.timedelta(days=1), True)]
    spark.createDataFrame(rows, schemas.ORDER_LOG).write.parquet(f"{folder}/order_log.parquet")
    main(["orders_per_minute_last_hour", folder, "--out", f"{folder}/counts"])
    assert [tuple(r) for r in spark.read.parquet(f"{folder}/counts").collect()] == [(t.strftime("%Y-%m-%d %H:%M"), 1)]

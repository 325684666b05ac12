"""Jobs that go on where an earlier run stopped: the daily order service and the refreshed store report."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from quoteflow.operators import inventory
from quoteflow.plans import batch, jobs
from quoteflow.sources.tables import read_table


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_refresh_reads_only_days_that_changed(spark, small, monkeypatch):
    folder = tempfile.mkdtemp(prefix="growing-")
    for name in os.listdir(small):
        if name != "budget_log.parquet":
            os.symlink(os.path.join(small, name), os.path.join(folder, name))
    log = pq.read_table(os.path.join(small, "budget_log.parquet"))
    os.mkdir(os.path.join(folder, "budget_log.parquet"))
    third = log.num_rows // 3
    read = []
    from quoteflow.sources import ingest

    whole = ingest.read_batches
    monkeypatch.setattr(ingest, "read_batches", lambda *a: read.append(a[2]) or whole(*a) if len(a) > 2 else whole(*a))
    out = tempfile.mkdtemp(prefix="refresh-")
    for part, chunk in enumerate((log.slice(0, 2 * third), log.slice(2 * third))):
        pq.write_table(chunk, os.path.join(folder, "budget_log.parquet", f"part-{part}.parquet"))
        read.clear()
        report = jobs.refresh_store_info(spark, folder, out)
        last = report.agg({"batch_date": "max"}).first()[0]
        assert rows(report.where(report["batch_date"] == last).drop("batch_date")) == rows(batch.store_info(spark, folder))
        days = {r[0] for r in report.select("batch_date").distinct().collect()}
        assert set(read) == days if part == 0 else 0 < len(read) < len(days)
    read.clear()
    assert rows(jobs.refresh_store_info(spark, folder, out)) == rows(report)
    assert read == []


@pytest.mark.parametrize("partitions", [1, 40])
def test_needed_opening_stock_is_the_least_that_refuses_no_order(spark, data_root, partitions):
    folder = os.path.join(data_root, "odd")
    orders, products, restocks = batch.order_rows_of(spark, folder), read_table(spark, folder, "products"), read_table(spark, folder, "restocks")
    needed = {r["id"]: r["needed_stock"] for r in inventory.opening_stock_needed(orders, products, restocks, partitions).collect()}

    def refused(less):
        stock = spark.createDataFrame([(i, n - less if n is not None else 0) for i, n in needed.items() if n is None or n >= less], "id long, stock_quantity int")
        known = orders.join(stock.select(stock["id"].alias("product_id")), "product_id", "left_semi")
        return {r[0] for r in inventory.allocate_stock(known, stock, restocks).where("NOT in_stock").select("product_id").distinct().collect()}

    unlimited = {i for i, n in needed.items() if n is None}
    assert refused(0) - unlimited == set()
    assert refused(1) - unlimited == {i for i, n in needed.items() if n}


def test_no_opening_stock_is_enough_above_the_cap(spark):
    t = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    at = lambda second: t + dt.timedelta(seconds=second)
    # Made-up orders: product 1 asks for more than the cap after a restock, product 2 before one.
    orders = spark.createDataFrame(
        [(1, 1, 1, 1, 1500, at(2), True), (2, 1, 1, 1, 501, at(3), True), (3, 1, 1, 2, 3000, at(0), True), (4, 1, 1, 2, 2000, at(4), True)],
        batch.schemas.ORDER_LOG,
    )
    restocks = spark.createDataFrame([(1, at(1)), (2, at(1)), (9, at(1))], batch.schemas.RESTOCKS)
    products = spark.createDataFrame([(1, 5), (2, 5), (3, 5)], "id long, stock_quantity int")
    for partitions in (1, 6):
        found = inventory.opening_stock_needed(orders, products, restocks, partitions).collect()
        assert sorted(map(tuple, found)) == [(1, 5, None), (2, 5, 4980), (3, 5, 0)]
    with pytest.raises(Exception, match="unknown product_id 2"):
        inventory.opening_stock_needed(orders, products.where("id <> 2"), restocks).collect()

"""Stock allocation against a plain sequential fold, over several numbers of partitions."""

import os

import pandas as pd
import pytest

from quoteflow.operators import inventory
from quoteflow.operators.validity import valid_orders
from quoteflow.sources.tables import read_table


def brute_force(folder):
    """The allocation rule, one product at a time, in plain Python."""
    orders = pd.read_parquet(os.path.join(folder, "order_log.parquet")).dropna().drop_duplicates("order_id")
    products = pd.read_parquet(os.path.join(folder, "products.parquet")).set_index("id")
    restocks = pd.read_parquet(os.path.join(folder, "restocks.parquet"))
    restocks = restocks[restocks.product_id.isin(products.index)]
    events = pd.concat(
        [
            pd.DataFrame({"product_id": orders.product_id, "t": orders.registration_time, "kind": 1,
                          "order_id": orders.order_id, "q": orders.quantity}),
            pd.DataFrame({"product_id": restocks.product_id, "t": restocks.registration_time, "kind": 0,
                          "order_id": -1, "q": 0}),
        ]
    ).sort_values(["product_id", "t", "kind", "order_id"])
    out = {}
    stock = {}
    for pid, kind, oid, q in zip(events.product_id, events.kind, events.order_id, events.q):
        s = stock.get(pid, int(products.loc[pid, "stock_quantity"]))
        if kind == 0:
            s = min(s + 20, 2000)
        else:
            served = s >= q
            if served:
                s -= int(q)
            out[int(oid)] = (bool(served), s)
        stock[pid] = s
    return out, stock


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("partitions", [1, 3, 50])
def test_allocation_equals_sequential_fold(spark, data_root, folder_name, partitions):
    folder = os.path.join(data_root, folder_name)
    want, _ = brute_force(folder)
    got = inventory.allocate_stock(
        valid_orders(read_table(spark, folder, "order_log")),
        read_table(spark, folder, "products"),
        read_table(spark, folder, "restocks"),
        partitions,
    ).collect()
    assert {r.order_id: (r.in_stock, r.stock_after) for r in got} == want
    assert all(r.stock_after >= 0 for r in got)


def test_closing_stock_equals_sequential_fold(spark, data_root):
    folder = os.path.join(data_root, "odd")
    _, final = brute_force(folder)
    got = inventory.closing_stock(
        valid_orders(read_table(spark, folder, "order_log")),
        read_table(spark, folder, "products"),
        read_table(spark, folder, "restocks"),
        partitions=50,
    ).collect()
    for r in got:
        assert r.closing_stock == final.get(r.id, r.opening_stock)
        if r.restock_count == 0:
            assert r.closing_stock == r.opening_stock - r.units_taken


def test_allocation_ignores_partitioning(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    orders = valid_orders(read_table(spark, folder, "order_log"))
    products = read_table(spark, folder, "products")
    restocks = read_table(spark, folder, "restocks")
    base = sorted(tuple(r) for r in inventory.allocate_stock(orders, products, restocks).collect())
    shuffled = sorted(
        tuple(r) for r in inventory.allocate_stock(orders.repartition(13), products, restocks.repartition(3)).collect()
    )
    assert base == shuffled


def test_one_crowded_instant_is_split_and_exact(spark):
    import datetime as dt
    from decimal import Decimal

    from quoteflow import schemas

    # Made-up rush: 600 orders and 30 restocks of one product at one instant.
    t = dt.datetime(2024, 3, 4, 12, 0, tzinfo=dt.timezone.utc)
    orders = spark.createDataFrame(
        [(10_000 - i, 1, 1, 7, 1 + (i * 31) % 9, t, True) for i in range(600)], schemas.ORDER_LOG
    )
    restocks = spark.createDataFrame([(7, t)] * 30, schemas.RESTOCKS)
    products = spark.createDataFrame([(7, "p", Decimal("1.00"), Decimal("1.000"), 150)], schemas.PRODUCTS)
    stock, want = min(150 + 20 * 30, 2000), {}
    for order_id, quantity in sorted((10_000 - i, 1 + (i * 31) % 9) for i in range(600)):
        served = stock >= quantity
        stock -= quantity if served else 0
        want[order_id] = (served, stock)
    for partitions in (1, 3, 50):
        got = inventory.allocate_stock(orders, products, restocks, partitions).collect()
        assert {r.order_id: (r.in_stock, r.stock_after) for r in got} == want


@pytest.mark.parametrize("restocks_at", [[], [150], [10, 290]])
@pytest.mark.parametrize("largest", [40_000, 3_000_000])
def test_large_opening_stock_across_partitions(spark, restocks_at, largest):
    import datetime as dt
    from decimal import Decimal

    from quoteflow import schemas

    # Made-up orders that use up five million units.
    t = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    quantities = [largest if i % 100 == 99 else 1 + (i * 7919) % 40_000 for i in range(300)]
    orders = spark.createDataFrame(
        [(i, 1, 1, 7, q, t + dt.timedelta(seconds=i), True) for i, q in enumerate(quantities)], schemas.ORDER_LOG
    )
    restocks = spark.createDataFrame([(7, t + dt.timedelta(seconds=i)) for i in restocks_at], schemas.RESTOCKS)
    products = spark.createDataFrame([(7, "p", Decimal("1.00"), Decimal("1.000"), 5_000_000)], schemas.PRODUCTS)
    stock, want = 5_000_000, {}
    for i, quantity in enumerate(quantities):
        stock = min(stock + 20, 2000) if i in restocks_at else stock
        served = stock >= quantity
        stock -= quantity if served else 0
        want[i] = (served, stock)
    got = inventory.allocate_stock(orders, products, restocks, partitions=9).collect()
    assert {r.order_id: (r.in_stock, r.stock_after) for r in got} == want


def test_partitions_of_stock_events_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(inventory, "PART_EVENTS", 100)
    events = spark.range(5000).selectExpr(
        "id % 3 AS product_id", "int(id % 2) AS kind", "id AS order_id", "id AS t_us", "1 AS quantity"
    )
    placed = inventory.place_events(events)
    assert placed.count() == 5000
    assert max(r["count"] for r in placed.groupBy("part").count().collect()) < 300


def test_a_task_sorts_no_more_events_when_there_are_more_of_them(spark):
    sizes = [rows / inventory.partitions_needed(spark.range(rows)) for rows in (1_600_000, 50_000_000)]
    assert max(sizes) <= 200_000

"""Random order and restock histories: the allocation equals a plain sequential fold."""

import datetime as dt
from decimal import Decimal

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quoteflow import schemas
from quoteflow.operators import inventory

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)

# Made-up histories: few products and few distinct instants, so ties between
# orders, and between orders and restocks, are common.
events = st.lists(
    st.tuples(
        st.sampled_from(["order", "restock"]),
        st.integers(1, 3),  # product
        st.integers(0, 5),  # instant, in seconds after T0
        st.integers(1, 40),  # quantity
    ),
    min_size=1,
    max_size=40,
)
openings = st.tuples(st.integers(0, 60), st.integers(0, 60), st.integers(1990, 2100))


def plain_fold(history, opening):
    rows = []
    for i, (kind, product, second, quantity) in enumerate(history):
        order_id = 1000 - i  # ids deliberately not in arrival order
        rows.append((product, second, 0 if kind == "restock" else 1, order_id, quantity))
    stock = {p: opening[p - 1] for p in (1, 2, 3)}
    out = {}
    for product, second, kind, order_id, quantity in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3])):
        if kind == 0:
            stock[product] = min(stock[product] + 20, 2000)
        elif stock[product] >= quantity:
            stock[product] -= quantity
            out[order_id] = (True, stock[product])
        else:
            out[order_id] = (False, stock[product])
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(history=events, opening=openings, partitions=st.sampled_from([1, 3, 50]))
def test_allocation_equals_plain_fold(spark, history, opening, partitions):
    check_against_plain_fold(spark, history, opening, partitions)


def test_pieces_chained_in_blocks_equal_plain_fold(spark, monkeypatch):
    monkeypatch.setattr(inventory, "BLOCK_PARTS", 2)
    # Made-up history: 400 orders and restocks of two products, with scarce stock.
    history = [("restock" if i % 7 == 0 else "order", 1 + i % 2, i // 3, 1 + (i * 37) % 40) for i in range(400)]
    check_against_plain_fold(spark, history, (30, 2050, 0), 9)


@given(
    history=st.lists(st.tuples(st.booleans(), st.integers(0, 60)), max_size=300),
    stock=st.integers(0, 300),
    cap=st.integers(20, 200),
)
def test_jumps_equal_one_step_at_a_time(history, stock, cap):
    brought = np.array([20 * (1 + q % 3) if restock else 0 for restock, q in history], dtype=np.int64)
    asked = np.array([0 if restock else q for restock, q in history], dtype=np.int64)
    done, after = inventory.fold_by_jumps(brought, asked, stock, cap)
    for i, (units, quantity) in enumerate(zip(brought.tolist(), asked.tolist())):
        served = units > 0 or stock >= quantity
        stock = min(stock + units, cap) if units else stock - quantity * served
        assert (bool(done[i]), int(after[i])) == (served, stock)


def check_against_plain_fold(spark, history, opening, partitions):
    products = spark.createDataFrame(
        [(p, f"p{p}", Decimal("1.00"), Decimal("1.000"), opening[p - 1]) for p in (1, 2, 3)], schemas.PRODUCTS
    )
    orders = spark.createDataFrame(
        [
            (1000 - i, 1, 1, product, quantity, T0 + dt.timedelta(seconds=second), True)
            for i, (kind, product, second, quantity) in enumerate(history)
            if kind == "order"
        ],
        schemas.ORDER_LOG,
    )
    restocks = spark.createDataFrame(
        [(product, T0 + dt.timedelta(seconds=second)) for kind, product, second, _ in history if kind == "restock"],
        schemas.RESTOCKS,
    )
    want = plain_fold(history, opening)
    got = inventory.allocate_stock(orders, products, restocks, partitions).collect()
    assert {r.order_id: (r.in_stock, r.stock_after) for r in got} == want

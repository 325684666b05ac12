"""A hand-worked eight-order example: graph, prices, stock, decisions and the five reports.

The city is a chain A-F with extra links A-D (given twice, once reversed),
a self-loop C-C and B-A (repeating a chain link).  Orders exercise: free
shipping in one neighborhood, an order too large for the stock, a smaller
order served after a refused one, a declined order that still takes stock, an
exact half cent, and orders on both time bounds of the last hour.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from quoteflow import schemas
from quoteflow.operators import graph, inventory, reports
from quoteflow.operators.validity import valid_orders
from quoteflow.sources.tables import Dimensions

AS_OF = "2024-01-01 12:00:00"
HOUR = dt.timedelta(hours=1)


def t(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def city(spark):
    neighborhoods = spark.createDataFrame([(i, n) for i, n in enumerate("ABCDEF")], schemas.NEIGHBORHOODS)
    links = spark.createDataFrame([("A", "D"), ("D", "A"), ("C", "C"), ("B", "A")], schemas.NEIGHBORHOOD_LINKS)
    return neighborhoods, links


@pytest.fixture(scope="module")
def dims(spark):
    consumers = spark.createDataFrame(
        [(i + 1, f"First{i + 1}", f"Last{i + 1}", dt.date(1990, 1, 1), n) for i, n in enumerate("ABCDEF")],
        schemas.CONSUMERS,
    )
    stores = spark.createDataFrame(
        [
            (1, "T-001", "One, Two and Sons", "A", Decimal("0.25")),
            (2, "T-002", "Far End", "F", Decimal("0.1")),
            (3, "T-003", "No Orders", "C", Decimal("0.5")),
        ],
        schemas.STORES,
    )
    products = spark.createDataFrame(
        [
            (1, "scarce", Decimal("10.00"), Decimal("2.000"), 10),
            (2, "plenty", Decimal("19.99"), Decimal("0.125"), 1990),
            (3, "gone", Decimal("150.00"), Decimal("10.000"), 0),
        ],
        schemas.PRODUCTS,
    )
    return Dimensions(consumers, stores, products)


@pytest.fixture(scope="module")
def orders(spark):
    rows = [
        (1, 1, 1, 1, 4, t("2024-01-01 10:30:00"), True),
        (2, 2, 1, 1, 7, t("2024-01-01 11:00:00"), True),
        (3, 3, 2, 1, 5, t("2024-01-01 11:15:10"), False),
        (4, 4, 1, 1, 2, t("2024-01-01 11:15:59"), True),
        (5, 5, 2, 1, 1, t("2024-01-01 11:40:00"), True),
        (6, 2, 1, 2, 4, t("2024-01-01 11:40:30"), True),
        (7, 6, 2, 2, 1, t("2024-01-01 11:59:00"), False),
        (8, 2, 2, 3, 1, t("2024-01-01 12:00:00"), True),
    ]
    # A re-sent copy of order 6 and a torn row, which must not count.
    rows += [rows[5], (9, None, 1, 1, 1, t("2024-01-01 11:41:00"), True)]
    return valid_orders(spark.createDataFrame(rows, schemas.ORDER_LOG))


@pytest.fixture(scope="module")
def restocks(spark):
    return spark.createDataFrame([], schemas.RESTOCKS)


@pytest.fixture(scope="module")
def distances(city, dims):
    return graph.store_distances(city[0], city[1], dims.stores)


def test_city_edges(city):
    edges = sorted(tuple(r) for r in graph.city_edges(*city).collect())
    assert edges == [("A", "B"), ("A", "D"), ("B", "C"), ("C", "D"), ("D", "E"), ("E", "F")]


def test_all_distances(city):
    rows = {(r.src, r.dst): r.distance for r in graph.neighborhood_distances(*city).collect()}
    assert len(rows) == 36
    assert max(rows.values()) == 4 and rows[("B", "F")] == 4
    assert all(rows[(a, b)] == rows[(b, a)] for a, b in rows)


def test_repeated_name_is_one_vertex(spark):
    neighborhoods = spark.createDataFrame([(0, "A"), (1, "B"), (2, "B"), (3, "C")], schemas.NEIGHBORHOODS)
    links = spark.createDataFrame([], schemas.NEIGHBORHOOD_LINKS)
    assert sorted(tuple(r) for r in graph.city_edges(neighborhoods, links).collect()) == [("A", "B"), ("B", "C")]


WANT_DECISIONS = [
    (1, 0, Decimal("40.00"), "approved", None, 6),
    (2, 1, Decimal("73.50"), "rejected", "out_of_stock", 6),
    (3, 3, Decimal("53.00"), "rejected", "declined", 1),
    (4, 1, Decimal("21.00"), "rejected", "out_of_stock", 1),
    (5, 1, Decimal("10.20"), "approved", None, 0),
    (6, 1, Decimal("80.09"), "approved", None, 1986),
    (7, 0, Decimal("19.99"), "rejected", "declined", 1985),
    (8, 4, Decimal("154.00"), "rejected", "out_of_stock", 0),
]


def test_orders_per_minute(orders):
    got = reports.orders_per_minute(reports.recent(orders, AS_OF, HOUR)).collect()
    assert [tuple(r) for r in got] == [
        ("2024-01-01 11:15", 2),
        ("2024-01-01 11:40", 2),
        ("2024-01-01 11:59", 1),
        ("2024-01-01 12:00", 1),
    ]


def test_single_row_store_has_no_gap(spark):
    rows = [(1, t("2024-01-01 10:00:00"), 1, 9, 1, 1, "approved", Decimal("1.00"), t("2024-01-01 10:00:01"), 0)]
    schema = StructType(schemas.BUDGET_LOG.fields + [StructField("distance", IntegerType())])
    assert reports.store_info(spark.createDataFrame(rows, schema)).collect()[0].avg_time_between_orders is None


def test_top_regions(orders, dims):
    hour = reports.top_regions(reports.recent(orders, AS_OF, HOUR), dims.consumers).collect()
    assert [tuple(r) for r in hour] == [("B", 2), ("C", 1), ("D", 1), ("E", 1), ("F", 1)]
    always = reports.top_regions(orders, dims.consumers).collect()
    assert [tuple(r) for r in always] == [("B", 3), ("A", 1), ("C", 1), ("D", 1), ("E", 1)]


def test_apply_restocks(spark, dims):
    restocks = spark.createDataFrame(
        [(2, t("2024-01-01 09:00:00")), (3, t("2024-01-01 09:00:00")), (3, t("2024-01-01 09:30:00")), (99, t("2024-01-01 09:30:00"))],
        schemas.RESTOCKS,
    )
    got = sorted(tuple(r) for r in inventory.apply_restocks(dims.products, restocks).collect())
    assert got == [(1, 10), (2, 2000), (3, 40)]


def test_restock_before_order_at_same_instant(spark, dims):
    orders = spark.createDataFrame(
        [
            (20, 1, 1, 3, 20, t("2024-01-01 09:00:00"), True),
            (21, 1, 1, 3, 20, t("2024-01-01 09:00:00"), True),
            (10, 1, 1, 3, 20, t("2024-01-01 09:00:00"), True),
        ],
        schemas.ORDER_LOG,
    )
    restocks = spark.createDataFrame([(3, t("2024-01-01 09:00:00")), (3, t("2024-01-01 09:00:00"))], schemas.RESTOCKS)
    got = sorted(
        (r.order_id, r.in_stock, r.stock_after)
        for r in inventory.allocate_stock(orders, dims.products, restocks).collect()
    )
    # Two restocks give 40 units: the two lowest order ids are served.
    assert got == [(10, True, 20), (20, True, 0), (21, False, 0)]


def test_unknown_product_fails(spark, dims, restocks):
    orders = spark.createDataFrame([(1, 1, 1, 77, 1, t("2024-01-01 09:00:00"), True)], schemas.ORDER_LOG)
    with pytest.raises(Exception, match="unknown product_id 77"):
        inventory.allocate_stock(orders, dims.products, restocks).collect()


def test_minute_label_ignores_session_zone(spark):
    from quoteflow.functions.columns import minute_label

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([(t("2024-03-10 11:59:59.999999").replace(tzinfo=dt.timezone.utc),)], "t timestamp")
        assert df.select(minute_label(F.col("t"))).collect()[0][0] == "2024-03-10 11:59"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_closing_stock(orders, dims, restocks):
    got = sorted(tuple(r) for r in inventory.closing_stock(orders, dims.products, restocks).collect())
    assert got == [(1, 10, 0, 10, 0), (2, 1990, 0, 5, 1985), (3, 0, 0, 0, 0)]


def test_log_quality_counts(spark):
    from quoteflow.sources import ingest

    # Made-up log rows: one order sent three times, one torn row, two plain orders.
    a = (1, 1, 1, 1, 1, t("2024-01-01 09:00:00"), True)
    rows = [a, a, a, (2, 1, 1, 1, 1, t("2024-01-01 09:01:00"), False), (3, None, 1, 1, 1, t("2024-01-01 09:02:00"), True),
            (4, 2, 1, 1, 2, t("2024-01-01 09:03:00"), True)]
    budget = (1, t("2024-01-01 09:00:00"), 1, 1, 1, 1, "created", Decimal("1.00"), t("2024-01-01 09:00:01"))
    budgets = [budget, budget, budget[:6] + ("approved",) + budget[7:], budget[:7] + (None,) + budget[8:]]
    summary = ingest.log_quality_summary(
        spark.createDataFrame(rows, schemas.ORDER_LOG), spark.createDataFrame(budgets, schemas.BUDGET_LOG)
    )
    got = {r.table_name: tuple(r)[1:] for r in summary.collect()}
    assert got == {"order_log": (6, 1, 5, 2), "budget_log": (4, 1, 3, 1)}


def test_state_filters_match_exact_spellings(spark):
    # Made-up states: exact spellings plus case and space variants that must not match.
    states = ["cancelled", "canceled", "Canceled", " canceled", "rejected", "Rejected", "pending"]
    rows = [(i, t("2024-01-01 09:00:00"), 1, 1, 1, 1, s, Decimal("1.00"), t("2024-01-01 09:00:01")) for i, s in enumerate(states)]
    df = spark.createDataFrame(rows, schemas.BUDGET_LOG)
    assert sorted(r.state for r in reports.with_state(df, ["cancelled", "canceled"]).collect()) == ["canceled", "cancelled"]
    assert [tuple(r) for r in reports.rejections_by_product(df).collect()] == [(1, 1)]
    info = reports.store_info(df.withColumn("distance", F.lit(0)))
    assert info.collect()[0].rejected_cancelled_budgets == 3

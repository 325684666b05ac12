"""Declared schemas of every table the library reads or writes.

Readers never infer types: logs are read with these schemas so that ids stay
64-bit, money stays decimal and instants keep their microseconds.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
UNIT_PRICE = DecimalType(12, 2)
WEIGHT = DecimalType(6, 3)
WEIGHT_RATE = DecimalType(10, 9)
# Exact shipping price: weight * rate * (quantity * distance) has 12 decimals.
EXACT_MONEY = DecimalType(38, 12)
REVENUE = DecimalType(28, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


NEIGHBORHOODS = _schema(("pos", IntegerType()), ("name", StringType()))

NEIGHBORHOOD_LINKS = _schema(("src", StringType()), ("dst", StringType()))

STORES = _schema(
    ("id", LongType()),
    ("cnpj", StringType()),
    ("name", StringType()),
    ("neighborhood", StringType()),
    ("weight_rate", WEIGHT_RATE),
)

PRODUCTS = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("price", UNIT_PRICE),
    ("weight", WEIGHT),
    ("stock_quantity", IntegerType()),
)

CONSUMERS = _schema(
    ("id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("dob", DateType()),
    ("neighborhood", StringType()),
)

ORDER_LOG = _schema(
    ("order_id", LongType()),
    ("consumer_id", LongType()),
    ("store_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("registration_time", TimestampType()),
    ("accepted", BooleanType()),
)

# The order service's older text log: no key, no answer to the quote.
UNKEYED_ORDER_LOG = StructType([f for f in ORDER_LOG.fields if f.name not in ("order_id", "accepted")])

BUDGET_LOG = _schema(
    ("id", LongType()),
    ("creation_date", TimestampType()),
    ("consumer_id", LongType()),
    ("store_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("state", StringType()),
    ("price", MONEY),
    ("registration_time", TimestampType()),
)

RESTOCKS = _schema(("product_id", LongType()), ("registration_time", TimestampType()))

# What the stock allocation says about an order.
ALLOCATION = _schema(
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("registration_time", TimestampType()),
    ("quantity", IntegerType()),
    ("in_stock", BooleanType()),
    ("stock_after", IntegerType()),
)

# A budget log row as this system writes it: the nine legacy columns, plus the
# hop distance used for pricing and the reason a quote was rejected.
PROCESSED_BUDGET_LOG = StructType(
    BUDGET_LOG.fields
    + [StructField("distance", IntegerType(), True), StructField("reject_reason", StringType(), True)]
)

TABLES: dict[str, StructType] = {
    "neighborhoods": NEIGHBORHOODS,
    "neighborhood_links": NEIGHBORHOOD_LINKS,
    "stores": STORES,
    "products": PRODUCTS,
    "consumers": CONSUMERS,
    "order_log": ORDER_LOG,
    "budget_log": BUDGET_LOG,
    "restocks": RESTOCKS,
}

ORDER_COLUMNS = ORDER_LOG.fieldNames()
BUDGET_COLUMNS = BUDGET_LOG.fieldNames()

# Budget states as the order service writes them.  "cancelled" is an accepted
# second spelling of "canceled".
CREATED = "created"
APPROVED = "approved"
REJECTED = "rejected"
PENDING = "pending"
CANCELED = "canceled"
CANCELLED = "cancelled"

# Why a quote was rejected.
OUT_OF_STOCK = "out_of_stock"
DECLINED = "declined"

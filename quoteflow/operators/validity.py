"""Which log rows count.

* A **valid order** is an ``order_log`` row with no null field.  The order
  service re-sends some orders; the copies are identical and share
  ``order_id``, so valid rows are reduced to one per ``order_id``.
* A **valid budget row** is a ``budget_log`` row with no null field.  Budget
  ids restart every few quotes and both rows of a quote share one, so nothing
  is ever deduplicated there: repeated rows all count.
* A **torn row** has a null in at least one field.  Ingest jobs keep torn rows
  in a quarantine table instead of dropping them silently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow import schemas


def all_present(columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def any_missing(columns: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def complete_orders(orders: DataFrame) -> DataFrame:
    """Order rows with no null field, re-sent copies still included."""
    return orders.where(all_present(schemas.ORDER_COLUMNS))


def valid_orders(orders: DataFrame) -> DataFrame:
    """One row per order: complete rows, re-sent copies dropped.

    Copies are identical, so which one survives does not matter.  Apply time
    filters *before* this step: copies share their instant, and the shuffle on
    ``order_id`` then only moves the rows in range.
    """
    return complete_orders(orders).dropDuplicates(["order_id"])


def torn_orders(orders: DataFrame) -> DataFrame:
    return orders.where(any_missing(schemas.ORDER_COLUMNS))


def valid_budgets(budgets: DataFrame) -> DataFrame:
    """Budget rows with no null field; repeated rows are kept."""
    return budgets.where(all_present(schemas.BUDGET_COLUMNS))


def torn_budgets(budgets: DataFrame) -> DataFrame:
    return budgets.where(any_missing(schemas.BUDGET_COLUMNS))

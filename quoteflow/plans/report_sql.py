"""The five reports as Spark SQL over the views of ``sources.views``.

Each query reads the views ``orders``, ``budgets``, ``consumers``, ``stores``
and ``store_distances``; ``{lower}`` and ``{upper}`` are the bounds of the
trailing range, as epoch microseconds.  The results equal the DataFrame
reports in ``operators.reports``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quoteflow.functions.columns import DEFAULT_LOOKBACK, epoch_micros
from quoteflow.plans.batch import REPORT_AS_OF, store_distances
from quoteflow.sources.views import register_log_views, register_region_views

# Minute label of an instant, in UTC whatever the session time zone.
_MINUTE = (
    "concat(cast(date_from_unix_date(cast(floor(unix_micros({t}) / 86400000000) as int)) as string), ' ', "
    "lpad(cast(cast(floor(pmod(unix_micros({t}), 86400000000) / 3600000000) as int) as string), 2, '0'), ':', "
    "lpad(cast(cast(floor(pmod(unix_micros({t}), 3600000000) / 60000000) as int) as string), 2, '0'))"
)

_IN_RANGE = "registration_time > timestamp_micros({lower}) AND registration_time <= timestamp_micros({upper})"

REPORT_SQL = {
    "orders_per_minute_last_hour": f"""
        SELECT {_MINUTE.format(t="registration_time")} AS minute, count(*) AS order_count
        FROM orders
        WHERE {_IN_RANGE}
        GROUP BY 1
        ORDER BY minute
    """,
    "budgets_per_minute_last_hour": f"""
        SELECT {_MINUTE.format(t="registration_time")} AS minute, state, count(*) AS budget_count
        FROM budgets
        WHERE {_IN_RANGE}
        GROUP BY 1, state
        ORDER BY minute, state
    """,
    "store_info": """
        SELECT b.store_id,
               count(*) AS total_budgets,
               count_if(b.state = 'approved') AS approved_budgets,
               count_if(b.state IN ('rejected', 'cancelled', 'canceled')) AS rejected_cancelled_budgets,
               CAST(sum(CASE WHEN b.state = 'approved' THEN b.price ELSE 0 END) AS DECIMAL(28,2)) AS total_revenue,
               CASE WHEN count(*) > 1 THEN
                   CAST(max(unix_micros(b.registration_time)) - min(unix_micros(b.registration_time)) AS DOUBLE)
                   / CAST(count(*) - 1 AS DOUBLE) / 1000000.0
               END AS avg_time_between_orders,
               max(b.distance) AS max_distance,
               avg(b.distance) AS avg_distance,
               min(b.distance) AS min_distance
        FROM (
            SELECT b.store_id, b.state, b.price, b.registration_time, coalesce(d.distance, raise_error(concat(
                       'no distance from store_id ', b.store_id, ' to consumer_id ', b.consumer_id))) AS distance
            FROM budgets b
            LEFT JOIN consumers c ON c.id = b.consumer_id
            LEFT JOIN stores s ON s.id = b.store_id
            LEFT JOIN store_distances d ON d.src = s.neighborhood AND d.dst = c.neighborhood
        ) b
        GROUP BY b.store_id
    """,
    "products_out_of_stock_last_hour": f"""
        SELECT product_id, count(*) AS out_of_stock_count
        FROM budgets
        WHERE state = 'rejected' AND {_IN_RANGE}
        GROUP BY product_id
        ORDER BY out_of_stock_count DESC, product_id
        LIMIT 10
    """,
    "regions_most_orders_last_hour": f"""
        SELECT c.neighborhood AS region, count(*) AS order_count
        FROM orders o JOIN consumers c ON c.id = o.consumer_id
        WHERE {_IN_RANGE.replace("registration_time", "o.registration_time")}
        GROUP BY c.neighborhood
        ORDER BY order_count DESC, region
        LIMIT 5
    """,
}


# Over the views of ``register_region_views``.
REGION_OVERVIEW_SQL = """
    WITH ordered AS (
        SELECT region, count(*) AS order_count FROM orders WHERE region IS NOT NULL GROUP BY region
    ), quoted AS (
        SELECT region, count(*) AS budget_count, count_if(state = 'approved') AS approved_budgets,
               sum(CASE WHEN state = 'approved' THEN price ELSE 0 END) AS total_revenue, avg(distance) AS avg_distance
        FROM budgets WHERE region IS NOT NULL GROUP BY region
    )
    SELECT region, coalesce(order_count, 0) AS order_count, coalesce(budget_count, 0) AS budget_count,
           coalesce(approved_budgets, 0) AS approved_budgets,
           CAST(coalesce(total_revenue, 0) AS DECIMAL(28,2)) AS total_revenue, avg_distance
    FROM ordered FULL JOIN quoted USING (region)
"""


def region_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare regions: their orders, quotes, revenue and mean distance, from SQL over the published views.

    Leaves the views registered; the statements of ``REPORT_SQL`` run on them as well.
    """
    register_region_views(spark, base_dir, store_distances(spark, base_dir))
    return spark.sql(REGION_OVERVIEW_SQL)


def run_report_sql(
    spark: SparkSession,
    base_dir: str,
    as_of: str | dt.datetime = REPORT_AS_OF,
    lookback: dt.timedelta = DEFAULT_LOOKBACK,
) -> dict[str, DataFrame]:
    """Register the views of ``base_dir`` and run the five report queries."""
    register_log_views(spark, base_dir, store_distances(spark, base_dir))
    upper = epoch_micros(as_of)
    lower = upper - int(lookback / dt.timedelta(microseconds=1))
    return {name: spark.sql(sql.format(lower=lower, upper=upper)) for name, sql in REPORT_SQL.items()}

"""Shared summary tables, written once so that many analyses can start from
them instead of re-aggregating the orders.

Each job writes its table (to the given path, or to a new folder under the
shared checkpoint root) and returns it read back, so later steps read the
compact summary rather than recomputing it from the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import history, rollups
from cartlens.plans.storage import run_folder
from cartlens.sources import tables as t
from cartlens.sources.schemas import CUSTOMER_ROLLUP


def customer_rollup(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the per-customer summary of the orders under ``root`` and read it back."""
    path = path or run_folder(spark, "customer-rollup")
    rollups.customer_rollup(t.purchases(spark, root)).select(*rollups.CUSTOMER_ROLLUP_COLUMNS).write.parquet(path)
    return spark.read.schema(CUSTOMER_ROLLUP).parquet(path)


def customer_month_rollup(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the per-customer, per-month summary and read it back.

    The table is partitioned by nothing and sorted by nothing: its readers
    group by customer, and writing it as plain files keeps the write a single
    pass.
    """
    path = path or run_folder(spark, "customer-month-rollup")
    rollups.customer_month_rollup(t.purchases(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def customer_month_end_history(spark: SparkSession, root: str, last_month=history.LAST_MONTH, path: str | None = None) -> DataFrame:
    """Write every customer's standing at each month end and read it back.

    One partition per month end, so that a report on some months reads only those.
    """
    path = path or run_folder(spark, "customer-month-ends")
    rows = history.customer_month_ends(t.purchases(spark, root), last_month)
    # Brings a month's rows together for few files, but splits months too large for one task.
    rows.hint("rebalance", "month_end").write.partitionBy("month_end").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*history.MONTH_END_COLUMNS)


CUSTOMER_ROLLUP_SQL = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS n_orders, CAST(count(order_amount) AS BIGINT) AS n_amounts,
       CAST(count(order_date) AS BIGINT) AS n_dates, CAST(sum(order_amount) AS DECIMAL(20,2)) AS revenue,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM purchases GROUP BY customer_id
"""

CUSTOMER_MONTH_ROLLUP_SQL = """
SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n_orders,
       CAST(sum(order_amount) AS DECIMAL(20,2)) AS revenue, min(order_date) AS first_date, max(order_date) AS last_date
FROM purchases GROUP BY 1, 2
"""

SUMMARY_SQL = {"customer_rollup": CUSTOMER_ROLLUP_SQL, "customer_month_rollup": CUSTOMER_MONTH_ROLLUP_SQL, "customer_month_end_history": history.CUSTOMER_MONTH_ENDS_SQL}

"""Customer and order summaries.

The summaries are written in SQL because a view must store its query text to reflect later loads.
The DataFrame functions run the same queries.
"""

from pyspark.sql import DataFrame, SparkSession

from tableferry.plans.retail import REPORTING_CUSTOMERS, REPORTING_ORDERS
from tableferry.sources.table import scan_table, table_as_sql

# Aggregate orders before the join to avoid skew from high-volume customers.
_ORDER_TOTALS_SQL = """
    SELECT customer_id,
           count(*) AS total_orders,
           count(order_amount) AS priced_orders,
           sum(CAST(order_amount AS DECIMAL(38, 2))) AS total_order_amount
    FROM {orders}
    GROUP BY customer_id
"""

# Use integer division to truncate the average to six decimal places, since avg() would round it.
_CUSTOMER_SUMMARY_SQL = f"""
    SELECT customer_id,
           first_name || ' ' || last_name AS customer_name,
           email, phone, city, state,
           coalesce(total_orders, 0) AS total_orders,
           CAST(coalesce(total_order_amount, 0) AS DECIMAL(38, 2)) AS total_order_amount,
           CAST(coalesce(total_order_amount * 1000000 DIV greatest(priced_orders, 1), 0)
                * 0.000001 AS DECIMAL(38, 6)) AS average_order_amount
    FROM {{customers}} LEFT JOIN ({_ORDER_TOTALS_SQL}) USING (customer_id)
"""

_ORDER_SUMMARY_SQL = """
    SELECT order_id, customer_id,
           first_name || ' ' || last_name AS customer_name,
           order_date, order_amount, order_status
    FROM {orders} JOIN {customers} USING (customer_id)
"""

VIEWS = {"customer_summary": _CUSTOMER_SUMMARY_SQL, "order_summary": _ORDER_SUMMARY_SQL}


def compute_order_totals(orders: DataFrame) -> DataFrame:
    """Aggregate orders by customer into order count, non-null amount count and total amount."""
    return orders.sparkSession.sql(_ORDER_TOTALS_SQL, orders=orders)


def summarize_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the customer summary from typed customer and order DataFrames."""
    return customers.sparkSession.sql(
        _CUSTOMER_SUMMARY_SQL, customers=customers, orders=orders
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every loaded customer with contact details, order count, total and average amount.

    Orders are counted regardless of status. Null amounts are excluded from the total and the
    average, and all metrics are zero for customers with no orders.
    """
    return summarize_customers(
        scan_table(spark, data_dir, REPORTING_CUSTOMERS),
        scan_table(spark, data_dir, REPORTING_ORDERS),
    )


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every loaded order that has a matching customer, with the customer's name."""
    return spark.sql(
        _ORDER_SUMMARY_SQL,
        customers=scan_table(spark, data_dir, REPORTING_CUSTOMERS),
        orders=scan_table(spark, data_dir, REPORTING_ORDERS),
    )


def create_views(
    spark: SparkSession, target_dir: str, namespace: str | None = None
) -> None:
    """Create or replace both summaries as views over the reporting tables in ``target_dir``.

    The views are not materialized, so they reflect later loads and merges. They are persisted in
    the catalog under ``namespace`` if given, and are session-scoped temporary views otherwise.
    """
    tables = {
        "customers": table_as_sql(spark, target_dir, REPORTING_CUSTOMERS),
        "orders": table_as_sql(spark, target_dir, REPORTING_ORDERS),
    }
    if namespace:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    view_type = "VIEW" if namespace else "TEMPORARY VIEW"
    for name, template in VIEWS.items():
        query = template.format(**tables)
        spark.sql(
            f"CREATE OR REPLACE {view_type} {qualified_view_name(name, namespace)} AS {query}"
        )


def drop_views(spark: SparkSession, namespace: str | None = None) -> None:
    """Drop both summary views if they exist."""
    for name in VIEWS:
        if namespace is None:
            spark.catalog.dropTempView(name)
        elif spark.catalog.databaseExists(namespace):
            spark.sql(f"DROP VIEW IF EXISTS {qualified_view_name(name, namespace)}")


def qualified_view_name(name: str, namespace: str | None = None) -> str:
    """Return the view name, qualified with ``namespace`` if given."""
    return f"{namespace}.{name}" if namespace else name

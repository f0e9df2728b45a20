"""Install persistent views and SQL functions in the catalog."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.functions import register_sql_functions
from tableferry.plans.reporting.summaries import create_views
from tableferry.sources.catalog import create_namespace

_FUNCTION_USAGE_SQL = """
    SELECT customer_id,
           {namespace}.proper_case(customer_name) AS proper_name,
           {namespace}.format_phone(phone) AS formatted_phone,
           total_orders, total_order_amount, last_order_date
    FROM {namespace}.customer_summary
    LEFT JOIN (
        SELECT customer_id, max(order_date) AS last_order_date
        FROM {namespace}.order_summary
        GROUP BY customer_id
    ) USING (customer_id)
"""


def install_reporting_objects(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Create or replace both summary views and both SQL functions in a namespace.

    No data is loaded; the views read the reporting tables in ``data_dir`` at query time. All four
    objects persist in the catalog. If ``namespace`` is omitted, a new one is created for a trial
    run. To verify the installation, queries the objects by name from a new session and returns
    one row per customer.
    """
    namespace = namespace or create_namespace(spark, "reporting")
    create_views(spark, data_dir, namespace)
    register_sql_functions(spark, namespace)
    return spark.newSession().sql(_FUNCTION_USAGE_SQL.format(namespace=namespace))

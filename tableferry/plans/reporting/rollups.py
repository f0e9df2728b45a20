"""Reports by month, location and customer. Values are grouped as stored, including nulls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.operators.bitsets import bit_mask, word_index
from tableferry.operators.metrics import (
    money_or_zero,
    money_total,
    compute_subtotals,
    total,
)
from tableferry.operators.ordering import add_running_aggregates, top_n_per_group
from tableferry.plans.reporting.summaries import customer_summary
from tableferry.plans.retail import REPORTING_ORDERS
from tableferry.sources.table import scan_table


def monthly_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, distinct buyers and revenue by month and status, with all subtotals.

    Distinct counts are not additive across groups, but bitmaps can be merged. Each buyer is one
    bit in a word covering 64 consecutive ids. Subtotals are aggregated from these words, which
    avoids expanding every order into four rows. The counts are exact.
    """
    bitmaps_df = (
        scan_table(spark, data_dir, REPORTING_ORDERS)
        .groupBy(
            F.trunc("order_date", "month").alias("order_month"),
            "order_status",
            word_index("customer_id").alias("word"),
        )
        .agg(
            F.count("*").alias("orders"),
            F.bit_or(bit_mask("customer_id")).alias("buyers"),
            money_total("order_amount").alias("amount"),
        )
    )
    grouping_sets = {
        "month_status": ["order_month", "order_status"],
        "month": ["order_month"],
        "status": ["order_status"],
        "total": [],
    }
    measures = [
        F.sum("orders").alias("orders"),
        F.bit_or("buyers").alias("buyers"),
        F.sum("amount").alias("amount"),
    ]
    return (
        compute_subtotals(bitmaps_df, grouping_sets, measures, within=["word"])
        .groupBy("grouping_level", "order_month", "order_status")
        .agg(
            total("orders").alias("order_count"),
            total(F.bit_count("buyers")).alias("customer_count"),
            money_total("amount").alias("total_amount"),
        )
    )


def location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the customer summary by city, by state and overall."""
    measures = [
        F.count("customer_id").alias("customer_count"),
        F.count_if(F.col("total_orders") > 0).alias("buyer_count"),
        total("total_orders").alias("total_orders"),
        money_total("total_order_amount").alias("total_order_amount"),
    ]
    grouping_sets = {"city": ["state", "city"], "state": ["state"], "total": []}
    return compute_subtotals(customer_summary(spark, data_dir), grouping_sets, measures)


def top_customers_by_state(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Return the top ``size`` buyers in each state by spend, breaking ties by customer id."""
    buyers = customer_summary(spark, data_dir).filter(F.col("total_orders") > 0)
    spend_desc = F.desc("total_order_amount")
    return top_n_per_group(
        buyers, "state", "customer_id", spend_desc, size, "state_rank"
    ).select(
        "state",
        "state_rank",
        "customer_id",
        "customer_name",
        "total_orders",
        "total_order_amount",
    )


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer's orders with running spend and days since the previous order.

    Orders are numbered by date (nulls last), then by id.
    """
    orders = scan_table(spark, data_dir, REPORTING_ORDERS).drop(
        "order_status", "load_date"
    )
    amount = money_or_zero(F.col("order_amount"))
    history_df = add_running_aggregates(
        orders,
        order=[F.asc_nulls_last("order_date"), "order_id"],
        sums={"orders_before": F.lit(1), "spent_before": amount},
        maxima={"previous_date": F.col("order_date")},
        group="customer_id",
    )
    return history_df.select(
        *orders.columns,
        (F.col("orders_before") + 1).alias("order_number"),
        (F.col("spent_before") + amount).alias("running_amount"),
        F.datediff("order_date", "previous_date").alias("days_since_previous"),
    )

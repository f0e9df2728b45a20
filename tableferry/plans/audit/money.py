"""Reconcile order amounts across all source orders, including duplicates and orphans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.operators.metrics import union_with_labels, money_total, total
from tableferry.operators.sketches import estimate_percentiles
from tableferry.plans.mapping import cleanse
from tableferry.plans.retail import ORDERS
from tableferry.plans.validation.sides import read_source_and_target


def amount_control_totals(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Reconcile monthly order counts and amounts between source and target.

    Orders without a parseable date are grouped into one row with a null month.
    """
    source_df, target_df = read_source_and_target(spark, data_dir, target_dir, ORDERS)

    def aggregate_by_month(orders_df: DataFrame, side: str) -> DataFrame:
        return orders_df.groupBy(
            F.trunc("order_date", "month").alias("order_month")
        ).agg(
            F.count("*").alias(f"{side}_orders"),
            money_total("order_amount").alias(f"{side}_amount"),
        )

    return (
        aggregate_by_month(cleanse(source_df, ORDERS), "source")
        .unionByName(aggregate_by_month(target_df, "target"), allowMissingColumns=True)
        .groupBy("order_month")
        .agg(
            *(total(name).alias(name) for name in ("source_orders", "target_orders")),
            *(
                money_total(name).alias(name)
                for name in ("source_amount", "target_amount")
            ),
        )
        .withColumn(
            "amount_difference", F.col("source_amount") - F.col("target_amount")
        )
    )


def approx_amount_quantiles(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    ranks: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compare the order amount distributions of source and target, without sorting either."""
    source_df, target_df = read_source_and_target(spark, data_dir, target_dir, ORDERS)
    orders_by_side = {"source": cleanse(source_df, ORDERS), "target": target_df}
    percentiles = {
        side: estimate_percentiles(df, "order_amount", ranks)
        for side, df in orders_by_side.items()
    }
    return union_with_labels("side", percentiles).withColumnRenamed(
        "order_amount", "amount"
    )

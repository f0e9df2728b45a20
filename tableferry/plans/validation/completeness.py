"""Completeness checks for source-only and target-only rows. Source rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.operators.joins import (
    get_new_rows,
    rows_with_parent,
    rows_without_parent,
)
from tableferry.operators.ordering import find_missing_ranges
from tableferry.operators.reconciliation import (
    reconcile_row_counts,
    find_target_only_rows,
)
from tableferry.plans.retail import CUSTOMERS, ORDERS, Entity, union_per_entity
from tableferry.plans.validation.sides import read_source_and_target
from tableferry.sources.table import scan_table


def reconcile_counts(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Compare row counts, and count the source rows whose id exists in the target.

    ``difference`` and ``rejected_count`` diverge when a loaded id is duplicated in the source or
    the target contains ids that are not in the source.
    """
    counts_df = union_per_entity(
        lambda e: reconcile_row_counts(
            *read_source_and_target(spark, data_dir, target_dir, e), e.key
        )
    )
    return counts_df.select(
        "entity",
        "source_count",
        "target_count",
        (F.col("source_count") - F.col("target_count")).alias("difference"),
        "migrated_count",
        (F.col("source_count") - F.col("migrated_count")).alias("rejected_count"),
    )


def missing_customers(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """List source customers that are missing from the target, with their raw names."""
    missing_df = get_new_rows(
        *read_source_and_target(spark, data_dir, target_dir, CUSTOMERS), "customer_id"
    )
    return missing_df.select("customer_id", "first_name", "last_name")


def missing_orders(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """List source orders that are missing from the target although their customer is loaded."""
    missing_df = get_new_rows(
        *read_source_and_target(spark, data_dir, target_dir, ORDERS), "order_id"
    )
    customers = scan_table(spark, target_dir or data_dir, CUSTOMERS.target)
    return rows_with_parent(
        missing_df.select("order_id", "customer_id"), customers, "customer_id"
    )


def rejected_orphans(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """List source orders that cannot load because their customer is null or not in the target."""
    orders = scan_table(spark, data_dir, ORDERS.source).select(
        "order_id", "customer_id"
    )
    customers = scan_table(spark, target_dir or data_dir, CUSTOMERS.target)
    return rows_without_parent(orders, customers, "customer_id")


def unexpected_target_rows(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """List target rows with no matching source row, which a row count check alone can miss."""

    def find_unexpected_rows(entity: Entity) -> DataFrame:
        target_only_df = find_target_only_rows(
            *read_source_and_target(spark, data_dir, target_dir, entity), entity.key
        )
        return target_only_df.select(F.col(entity.key).alias("row_key"), "load_date")

    return union_per_entity(find_unexpected_rows)


def missing_order_ranges(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Group missing orders into id ranges to show the gaps left by an interrupted load.

    Only a loaded order ends a range; orphans and gaps in the source id sequence do not.
    """
    source, target = read_source_and_target(spark, data_dir, target_dir, ORDERS)
    customers = scan_table(spark, target_dir or data_dir, CUSTOMERS.target)
    ranges_df = find_missing_ranges(
        rows_with_parent(source, customers, "customer_id"), target, "order_id"
    )
    return ranges_df.withColumnRenamed("key_count", "order_count")

"""Partitioned, sorted order storage that replaces database indexes on status and customer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions import APPROVED_STATUSES
from tableferry.operators.metrics import money_total
from tableferry.plans.retail import REPORTING_ORDERS
from tableferry.sources.spec import Field
from tableferry.sources.table import scan_table
from tableferry.sources.workspace import new_output_path

_LOOKUP_ORDERS_SPEC = REPORTING_ORDERS.extended(Field("status_folder"))
_OTHER_STATUS_BUCKETS = 256
_ROW_GROUP_BYTES = 16 * 1024 * 1024


def store_orders_for_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order target in a layout that enables data skipping by status or customer.

    The table is written to a new directory under ``<output_dir>/orders_for_lookup``. Returns
    control totals per status, computed from the written files.
    """
    path = new_output_path(spark, "orders_for_lookup", output_dir)
    write_for_lookup(scan_table(spark, data_dir, REPORTING_ORDERS), path)
    return (
        _read_orders(spark, path)
        .groupBy("order_status")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            money_total("order_amount").alias("total_amount"),
        )
    )


def write_for_lookup(orders: DataFrame, path: str) -> None:
    """Write orders partitioned by status and sorted by customer across each partition's files.

    Parquet min/max statistics then prune nearly every row group for a given customer. The order
    id is part of the sort key so that a high-volume customer is spread over several files.
    """
    sort_columns = ["status_folder", "customer_id", "order_id"]
    (
        orders.withColumn(
            "status_folder", _status_partition_value(F.col("order_status"))
        )
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .write.option("parquet.block.size", _ROW_GROUP_BYTES)
        .partitionBy("status_folder")
        .parquet(path)
    )


def read_orders_by_status(
    spark: SparkSession, path: str, status: str | None
) -> DataFrame:
    """Read the stored orders with exactly this status, scanning only its partition."""
    status_literal = F.lit(status).cast("string")
    partition_df = _read_orders(spark, path).filter(
        F.col("status_folder") == _status_partition_value(status_literal)
    )
    return partition_df.filter(F.col("order_status").eqNullSafe(status_literal)).drop(
        "status_folder"
    )


def read_orders_by_customer(
    spark: SparkSession, path: str, customer_id: int
) -> DataFrame:
    """Read one customer's stored orders."""
    return (
        _read_orders(spark, path)
        .filter(F.col("customer_id") == customer_id)
        .drop("status_folder")
    )


def _read_orders(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_LOOKUP_ORDERS_SPEC.schema).parquet(path)


def _status_partition_value(status: Column) -> Column:
    """Map a status to a path-safe partition value, since paths cannot distinguish null from ''."""
    hash_bucket = F.concat(
        F.lit("other-"), F.pmod(F.xxhash64(status), F.lit(_OTHER_STATUS_BUCKETS))
    )
    is_approved = status.isin(*APPROVED_STATUSES)
    return (
        F.when(status.isNull(), "none").when(is_approved, status).otherwise(hash_bucket)
    )

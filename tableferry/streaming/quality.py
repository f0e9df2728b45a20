"""Track hourly data quality metrics for incoming orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tableferry.operators.joins import mark_matches, filter_by_keys
from tableferry.operators.profiling import is_unconvertible
from tableferry.plans.mapping import RULES
from tableferry.plans.retail import ORDER_REFRESH, ORDERS, REPORTING_CUSTOMERS
from tableferry.sources.spec import Field, TableSpec
from tableferry.sources.table import Table, scan_table
from tableferry.sources.workspace import new_output_path
from tableferry.streaming import feed
from tableferry.streaming.changelog import Changelog

_LOSS_METRIC_COLUMNS = {
    "lost_dates": "order_date",
    "lost_amounts": "order_amount",
    "lost_statuses": "order_status",
}
_COUNTER_FIELDS = [
    Field(name, "bigint")
    for name in ("row_count", "null_keys", "orphan_orders", *_LOSS_METRIC_COLUMNS)
]
_HOURLY_QUALITY_SPEC = TableSpec(
    "hourly_order_quality", (Field("hour_start", "timestamp"), *_COUNTER_FIELDS)
)


def open_hourly_quality(spark: SparkSession, folder: str) -> Changelog:
    """Open the changelog of hourly data quality metrics in ``folder``."""
    return Changelog(spark, folder, _HOURLY_QUALITY_SPEC, ("hour_start",))


def count_defects(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count total rows and rows with each defect type, grouped by UTC extraction hour."""
    unconvertible_counts = (
        F.count_if(is_unconvertible(F.col(column), RULES[ORDERS][column])).alias(metric)
        for metric, column in _LOSS_METRIC_COLUMNS.items()
    )
    return (
        mark_matches(orders, customers, "customer_id", "has_customer")
        .groupBy(F.window("extracted_at", "1 hour").start.alias("hour_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("order_id")).alias("null_keys"),
            F.count_if(~F.col("has_customer")).alias("orphan_orders"),
            *unconvertible_counts,
        )
    )


def monitor_quality(
    landing_table: Table, target_dir: str, folder: str
) -> DataStreamWriter:
    """Add each micro-batch's defects to the hourly counts, including late and duplicate rows."""
    spark = landing_table.spark

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        customers = filter_by_keys(
            scan_table(spark, target_dir, REPORTING_CUSTOMERS), batch_df, "customer_id"
        )
        open_hourly_quality(spark, folder).add(
            count_defects(batch_df, customers), epoch
        )

    return feed.for_each_trigger(
        feed.read_stream(landing_table), folder, "monitor_quality", process_batch
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refreshes_per_trigger: int = feed.REFRESHES_PER_TRIGGER,
    target_dir: str | None = None,
) -> DataFrame:
    """Stream order refreshes; return hourly counts of null IDs, orphans and unconvertible values."""
    folder = output_dir or new_output_path(spark, "quality_monitor")
    landing_table = feed.open_landing_table(spark, folder, ORDER_REFRESH)
    job = monitor_quality(landing_table, target_dir or data_dir, folder)
    feed.replay_refreshes(data_dir, [landing_table], job, refreshes_per_trigger)
    return open_hourly_quality(spark, folder).current()

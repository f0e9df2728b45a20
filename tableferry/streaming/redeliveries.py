"""Deduplicate extracted order rows that are delivered more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tableferry.plans.retail import LEGACY_ORDERS, ORDER_REFRESH
from tableferry.sources.spec import Field
from tableferry.sources.table import Table
from tableferry.sources.workspace import new_output_path
from tableferry.streaming import feed

_DELIVERY_SPEC = LEGACY_ORDERS.extended(Field("extracted_at", "timestamp"))
ORDER_DELIVERIES = _DELIVERY_SPEC.extended(
    Field("extracted_second", "bigint"), name="order_deliveries"
)


def deduplicate_deliveries(landing_table: Table, folder: str) -> DataStreamWriter:
    """Append new rows to ``order_deliveries``, deduplicating on all columns but the refresh date.

    Duplicates share an extraction time, so only files overlapping the micro-batch's time range are
    read. The cost therefore scales with how late rows arrive, not with how long the job has run.
    """
    deliveries = Table(landing_table.spark, folder, ORDER_DELIVERIES)

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        # Parquet has usable min/max statistics for numbers, but not for Spark's default timestamps.
        incoming_df = batch_df.withColumn(
            "extracted_second", F.unix_seconds("extracted_at")
        )
        extracted_second = F.col("extracted_second")
        min_second, max_second = incoming_df.agg(
            F.min(extracted_second), F.max(extracted_second)
        ).first()
        existing_df = deliveries.read().filter(
            extracted_second.between(min_second, max_second)
        )
        new_df = _except_distinct(
            incoming_df.select(ORDER_DELIVERIES.columns), existing_df
        )
        deliveries.append(new_df, f"epoch_{epoch}")

    return feed.for_each_trigger(
        feed.read_stream(landing_table), folder, "drop_redeliveries", process_batch
    )


def stream_drop_redeliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refreshes_per_trigger: int = feed.REFRESHES_PER_TRIGGER,
) -> DataFrame:
    """Stream order refreshes and return the distinct raw deliveries, including all late arrivals."""
    folder = output_dir or new_output_path(spark, "order_deliveries")
    landing_table = feed.open_landing_table(spark, folder, ORDER_REFRESH)
    feed.replay_refreshes(
        data_dir,
        [landing_table],
        deduplicate_deliveries(landing_table, folder),
        refreshes_per_trigger,
    )
    return Table(spark, folder, ORDER_DELIVERIES).read().select(_DELIVERY_SPEC.columns)


def _except_distinct(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Compute ``EXCEPT`` as a single aggregation, deduplicating before rather than after the shuffle."""
    combined_df = df.withColumn("seen", F.lit(False)).unionByName(
        existing_df.withColumn("seen", F.lit(True))
    )
    flagged_df = combined_df.groupBy(*df.columns).agg(F.bool_or("seen").alias("seen"))
    return flagged_df.filter(~F.col("seen")).drop("seen")

"""Monitor refresh delivery delays, which indicate how long reports remain provisional."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tableferry.operators.metrics import union_with_labels
from tableferry.plans.retail import ENTITIES
from tableferry.sources.spec import Field, TableSpec
from tableferry.sources.table import Table
from tableferry.sources.workspace import new_output_path
from tableferry.streaming import feed
from tableferry.streaming.changelog import Changelog

_SECONDS_PER_DAY = 86_400
_GROUP_FIELDS = (
    Field("entity"),
    Field("refresh_date", "date"),
    Field("days_in_transit", "int"),
)
_DELAYS_SPEC = TableSpec(
    "delivery_delays", (*_GROUP_FIELDS, Field("row_count", "bigint"))
)


def open_delivery_delays(spark: SparkSession, folder: str) -> Changelog:
    """Open the changelog of delivery delay counts in ``folder``."""
    return Changelog(
        spark, folder, _DELAYS_SPEC, tuple(field.name for field in _GROUP_FIELDS)
    )


def monitor_delays(landing_tables: dict[str, Table], folder: str) -> DataStreamWriter:
    """Count each named feed's rows by refresh date and delay in UTC days since extraction.

    All rows are counted, including those from late or out-of-order refreshes.
    """
    streams = {
        name: feed.read_stream(landing_table).select("extracted_at", "refresh_date")
        for name, landing_table in landing_tables.items()
    }
    extraction_day = F.floor(F.unix_seconds("extracted_at") / _SECONDS_PER_DAY)
    days_in_transit = (F.unix_date("refresh_date") - extraction_day).cast("int")
    delay_stream = union_with_labels("entity", streams).withColumn(
        "days_in_transit", days_in_transit
    )
    delays = open_delivery_delays(delay_stream.sparkSession, folder)

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        delays.add(
            batch_df.groupBy(*delays.keys).agg(F.count("*").alias("row_count")), epoch
        )

    return feed.for_each_trigger(delay_stream, folder, "count_delays", process_batch)


def stream_delivery_delays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refreshes_per_trigger: int = feed.REFRESHES_PER_TRIGGER,
) -> DataFrame:
    """Stream the customer and order refreshes and return row counts by delivery delay in days."""
    folder = output_dir or new_output_path(spark, "delivery_delays")
    landing_tables = {
        e.name: feed.open_landing_table(spark, folder, e.refresh) for e in ENTITIES
    }
    job = monitor_delays(landing_tables, folder)
    feed.replay_refreshes(
        data_dir, list(landing_tables.values()), job, refreshes_per_trigger
    )
    return open_delivery_delays(spark, folder).current()

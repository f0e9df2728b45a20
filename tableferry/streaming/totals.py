"""Incrementally update each customer's order count and spend from new and corrected orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tableferry.functions import parse_amount
from tableferry.operators.joins import (
    build_key_range_filter,
    filter_by_keys,
    rows_with_parent,
)
from tableferry.operators.merging import get_latest_versions
from tableferry.operators.metrics import money_total
from tableferry.plans.reporting.summaries import customer_summary
from tableferry.plans.retail import ORDER_REFRESH, REPORTING_CUSTOMERS, REPORTING_ORDERS
from tableferry.sources.spec import Field, TableSpec
from tableferry.sources.table import Table, scan_table
from tableferry.sources.workspace import new_output_path
from tableferry.streaming import feed
from tableferry.streaming.changelog import EPOCH_COLUMN, INITIAL_EPOCH, Changelog

# Versions of an order are compared by these columns, in this order; the highest is current.
_VERSION_FIELDS = (
    Field("extracted_at", "timestamp"),
    Field("customer_id", "bigint"),
    Field("order_amount", "decimal(10,2)"),
)
_VERSION_COLUMNS = [field.name for field in _VERSION_FIELDS]
_VERSIONS_SPEC = TableSpec(
    "order_versions", (Field("order_id", "bigint"), *_VERSION_FIELDS)
)
_TOTALS_SPEC = TableSpec(
    "customer_totals",
    (
        Field("customer_id", "bigint"),
        Field("total_orders", "bigint"),
        Field("total_order_amount", "decimal(38,2)"),
    ),
)


def open_customer_totals(spark: SparkSession, folder: str) -> Changelog:
    """Open the changelog of customer totals in ``folder``."""
    return Changelog(spark, folder, _TOTALS_SPEC, ("customer_id",))


def maintain_totals(
    landing_table: Table, snapshot_dir: str, folder: str
) -> DataStreamWriter:
    """Initialize totals from the reporting tables in ``snapshot_dir``, then apply incoming orders.

    Each micro-batch retracts superseded order versions, adds the new ones, and writes only the
    affected customers. Snapshot orders are copied once, sorted by ID, so a micro-batch reads only
    the relevant ID ranges. The snapshot must not change for the lifetime of the job.
    """
    spark = landing_table.spark
    versions = Changelog(
        spark, folder, _VERSIONS_SPEC, ("order_id",), f"({', '.join(_VERSION_COLUMNS)})"
    )
    totals = open_customer_totals(spark, folder)
    customers = scan_table(spark, snapshot_dir, REPORTING_CUSTOMERS)
    original_orders = Table(
        spark, folder, _VERSIONS_SPEC.extended(name="original_orders")
    )
    if not totals.table.exists():
        # Orders of deleted customers are not included in any total, so there is nothing to retract.
        snapshot_orders = scan_table(spark, snapshot_dir, REPORTING_ORDERS)
        original_orders.replace(
            rows_with_parent(snapshot_orders, customers, "customer_id").orderBy(
                "order_id"
            )
        )
        totals.append(customer_summary(spark, snapshot_dir), INITIAL_EPOCH)
    orders = (
        feed.read_stream(landing_table)
        .filter(F.isnotnull("order_id"))
        .withColumn("order_amount", parse_amount(F.col("order_amount")))
        .select(_VERSIONS_SPEC.columns)
    )

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        valid_orders = rows_with_parent(
            batch_df, filter_by_keys(customers, batch_df, "customer_id"), "customer_id"
        )
        versions.append(
            get_latest_versions(valid_orders, ["order_id"], _VERSION_COLUMNS), epoch
        )
        totals.add(
            _compute_deltas(original_orders.read(), versions.entries(), epoch), epoch
        )

    return feed.for_each_trigger(orders, folder, "maintain_totals", process_batch)


def stream_customer_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refreshes_per_trigger: int = 1,
    target_dir: str | None = None,
) -> DataFrame:
    """Stream order refreshes and return each loaded customer's order count and spend.

    By default, the stored totals are updated after every refresh.
    """
    folder = output_dir or new_output_path(spark, "customer_totals")
    landing_table = feed.open_landing_table(spark, folder, ORDER_REFRESH)
    job = maintain_totals(landing_table, target_dir or data_dir, folder)
    feed.replay_refreshes(data_dir, [landing_table], job, refreshes_per_trigger)
    return open_customer_totals(spark, folder).current()


def _compute_deltas(
    snapshot_orders: DataFrame, versions: DataFrame, epoch: int
) -> DataFrame:
    """Compute each customer's change in order count and spend from the versions in ``epoch``."""
    affected_order_ids = versions.filter(F.col(EPOCH_COLUMN) == epoch).select(
        "order_id"
    )
    # Snapshot orders have no extraction time, so any streamed version takes precedence.
    initial_versions = snapshot_orders.withColumn(EPOCH_COLUMN, F.lit(INITIAL_EPOCH))
    version = F.struct(*_VERSION_COLUMNS)
    changed_orders = (
        versions.unionByName(initial_versions)
        .filter(build_key_range_filter(affected_order_ids, "order_id"))
        .join(affected_order_ids, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(
            F.max(version).alias("new"),
            F.max(F.when(F.col(EPOCH_COLUMN) < epoch, version)).alias("old"),
        )
        .filter(~F.col("new").eqNullSafe(F.col("old")))
    )

    def build_delta(version_column: str, sign: int) -> Column:
        return F.struct(
            F.col(f"{version_column}.customer_id").alias("customer_id"),
            F.lit(sign).alias("orders"),
            (F.col(f"{version_column}.order_amount") * sign).alias("amount"),
        )

    return (
        changed_orders.select(
            F.inline(F.array(build_delta("new", 1), build_delta("old", -1)))
        )
        .filter(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.sum("orders").alias("total_orders"),
            money_total("amount").alias("total_order_amount"),
        )
    )

"""Join the order and customer streams to distinguish late-arriving customers from orphan orders."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tableferry.operators.joins import (
    lookup,
    build_key_range_filter,
    filter_by_keys,
    rows_with_parent,
    rows_without_parent,
)
from tableferry.plans.retail import CUSTOMER_REFRESH, ORDER_REFRESH, REPORTING_CUSTOMERS
from tableferry.sources.spec import Field, TableSpec
from tableferry.sources.table import Table, scan_table
from tableferry.sources.workspace import new_output_path
from tableferry.streaming import feed
from tableferry.streaming.changelog import EPOCH_COLUMN, Changelog

# Maximum time an order may precede its customer before it is classified as an orphan.
MAX_CUSTOMER_WAIT = timedelta(hours=48)

_KEY_COLUMNS = ("order_id", "customer_id")
_KEY_FIELDS = tuple(Field(name, "bigint") for name in _KEY_COLUMNS)

# Rows with a null order_id record when the customer itself was first seen.
_FIRST_SEEN_SPEC = TableSpec(
    "first_sightings", (*_KEY_FIELDS, Field("seen_at", "timestamp"))
)
_SEEN_AT_FIELDS = (
    Field("order_seen_at", "timestamp"),
    Field("customer_seen_at", "timestamp"),
)
_OUTCOMES_SPEC = TableSpec(
    "order_outcomes", (*_KEY_FIELDS, *_SEEN_AT_FIELDS, Field("outcome"))
)


def order_outcomes(spark: SparkSession, state_dir: str) -> Changelog:
    """Open the order outcomes changelog stored in ``state_dir``."""
    return Changelog(spark, state_dir, _OUTCOMES_SPEC, _KEY_COLUMNS)


def track_late_customers(
    orders: Table,
    customers: Table,
    target_dir: str,
    state_dir: str,
    max_wait: timedelta = MAX_CUSTOMER_WAIT,
) -> DataStreamWriter:
    """Track the outcome of each incoming order whose customer is not in the target.

    The outcome is ``ready`` if the customer was extracted first, ``waited`` if it was extracted
    within ``max_wait`` after the order, and otherwise ``orphan``. Late data on either side updates
    it. First-seen records are stored by customer, so each micro-batch reads only the key ranges
    that cover its own customers.
    """
    spark = orders.spark
    first_seen_log = Changelog(
        spark,
        state_dir,
        _FIRST_SEEN_SPEC,
        _KEY_COLUMNS[::-1],
        rank="-unix_micros(seen_at)",
    )
    combined_stream = (
        feed.read_stream(orders)
        .filter(F.isnotnull("order_id"))
        .unionByName(feed.read_stream(customers), allowMissingColumns=True)
        .filter(F.isnotnull("customer_id"))
        .select(*_KEY_COLUMNS, "extracted_at")
    )

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        loaded_customers = filter_by_keys(
            scan_table(spark, target_dir, REPORTING_CUSTOMERS), batch_df, "customer_id"
        )
        unmatched_df = rows_without_parent(batch_df, loaded_customers, "customer_id")
        first_seen_df = unmatched_df.groupBy(*_KEY_COLUMNS).agg(
            F.min("extracted_at").alias("seen_at")
        )
        first_seen_log.append(first_seen_df, epoch)
        order_outcomes(spark, state_dir).append(
            _recompute_outcomes(first_seen_log.entries(), epoch, max_wait), epoch
        )

    return feed.for_each_trigger(
        combined_stream, state_dir, "await_customers", process_batch
    )


def stream_orders_await_customer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refreshes_per_trigger: int = feed.REFRESHES_PER_TRIGGER,
    target_dir: str | None = None,
) -> DataFrame:
    """Replay both refresh feeds and return outcomes for orders whose customer is not yet loaded."""
    state_dir = output_dir or new_output_path(spark, "order_outcomes")
    orders = feed.open_landing_table(spark, state_dir, ORDER_REFRESH)
    customers = feed.open_landing_table(spark, state_dir, CUSTOMER_REFRESH)
    writer = track_late_customers(orders, customers, target_dir or data_dir, state_dir)
    feed.replay_refreshes(data_dir, [orders, customers], writer, refreshes_per_trigger)
    return order_outcomes(spark, state_dir).current()


def _recompute_outcomes(
    entries_df: DataFrame, epoch: int, max_wait: timedelta
) -> DataFrame:
    """Recompute outcomes where the order's or customer's first-seen time changed in ``epoch``."""
    affected_customers = (
        entries_df.filter(F.col(EPOCH_COLUMN) == epoch).select("customer_id").distinct()
    )
    pruned_df = entries_df.filter(
        build_key_range_filter(affected_customers, "customer_id")
    )
    previous_seen_at = F.min(F.when(F.col(EPOCH_COLUMN) < epoch, F.col("seen_at")))
    first_seen_df = (
        rows_with_parent(pruned_df, affected_customers, "customer_id")
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.min("seen_at").alias("seen_at"),
            F.min("seen_at").eqNullSafe(previous_seen_at).alias("known"),
        )
    )
    orders = first_seen_df.filter(F.isnotnull("order_id")).toDF(
        *_KEY_COLUMNS, "order_seen_at", "order_known"
    )
    customers = first_seen_df.filter(F.isnull("order_id")).toDF(
        *_KEY_COLUMNS, "customer_seen_at", "customer_known"
    )
    delay_micros = F.unix_micros("customer_seen_at") - F.unix_micros("order_seen_at")
    outcome = (
        F.when(delay_micros <= 0, "ready")
        .when(delay_micros <= max_wait // timedelta(microseconds=1), "waited")
        .otherwise("orphan")
    )
    return (
        lookup(orders, customers.drop("order_id"), ["customer_id"], "left")
        .filter(~F.col("order_known") | ~F.col("customer_known"))
        .withColumn("outcome", outcome)
    )

"""Incremental jobs that update the target tables from the nightly refreshes."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions import proper_case
from tableferry.operators.constraints import find_foreign_key_violations
from tableferry.operators.disposition import (
    LOAD,
    classify_rows,
    find_conflicting_keys,
    add_validation_flags,
)
from tableferry.operators.joins import lookup, get_new_rows
from tableferry.operators.loading import LOAD_LOG, LoadConfig, load_strict_batches
from tableferry.operators.merging import upsert
from tableferry.operators.refreshes import load_refreshes, get_refresh_log
from tableferry.plans.mapping import cleanse
from tableferry.plans.retail import CUSTOMERS, ENTITIES, ORDERS, union_per_entity
from tableferry.plans.warehouse import Warehouse
from tableferry.sources.spec import Field
from tableferry.sources.table import scan_table
from tableferry.sources.workspace import new_output_path, staged, write_reports

# Scheduled time of the catch-up merge. Trial runs use it as the load date of changed rows.
MERGE_TIME = datetime(2025, 7, 10, 2, tzinfo=timezone.utc)


def migrate_refreshes(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    load_date: datetime | None = None,
) -> DataFrame:
    """Load the refreshes sequentially, customers before orders, and return the audit log.

    The log counts every input row under exactly one disposition. Skipped rows are written to the
    rejects table and not retried, though a later refresh may load the same id. A rerun on the
    same ``target_dir`` resumes from the first load missing from the log.
    """
    warehouse = Warehouse.open(spark, data_dir, target_dir)
    load_refreshes(
        [
            (scan_table(spark, data_dir, e.refresh), warehouse.route(e))
            for e in ENTITIES
        ],
        load_date,
    )
    log_df = union_per_entity(
        lambda entity: get_refresh_log(warehouse.table(entity.target)).read()
    )
    key_cols = ["refresh_date", "entity"]
    return log_df.select(*key_cols, *log_df.drop(*key_cols).columns).orderBy(*key_cols)


def migrate_customers_strict(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    load_date: datetime | None = None,
) -> DataFrame:
    """Load each customer refresh as an all-or-nothing batch and report its return code and counts.

    Null names are not replaced with a default. A new row with a null name fails its batch, as
    does a duplicate id or a value that exceeds its column width.
    """
    warehouse = Warehouse.open(spark, data_dir, target_dir, [CUSTOMERS])
    config = warehouse.route(CUSTOMERS, first_name=proper_case, last_name=proper_case)
    return _run_strict_loads(
        scan_table(spark, data_dir, CUSTOMERS.refresh), config, load_date
    )


def migrate_orders_strict(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    load_date: datetime | None = None,
) -> DataFrame:
    """Load each order refresh as an all-or-nothing batch and report its return code and counts.

    Orphans are skipped; a duplicate id among the remaining new rows fails the batch.
    """
    config = Warehouse.open(spark, data_dir, target_dir).route(ORDERS)
    return _run_strict_loads(
        scan_table(spark, data_dir, ORDERS.refresh), config, load_date
    )


def upsert_customers(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    load_date: datetime | None = MERGE_TIME,
) -> DataFrame:
    """Upsert the latest version of each refreshed customer and return the full target table."""
    config = Warehouse.open(spark, data_dir, target_dir, [CUSTOMERS]).route(CUSTOMERS)
    return upsert(
        scan_table(spark, data_dir, CUSTOMERS.refresh),
        config,
        "extracted_at",
        load_date,
    )


def upsert_orders(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    load_date: datetime | None = MERGE_TIME,
) -> DataFrame:
    """Upsert refreshed orders into the target so reports reflect updated statuses and amounts."""
    config = Warehouse.open(spark, data_dir, target_dir).route(ORDERS)
    return upsert(
        scan_table(spark, data_dir, ORDERS.refresh), config, "extracted_at", load_date
    )


def release_orphan_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Retry orders rejected as orphans against late-arriving customers from the refreshes.

    Writes two datasets under ``<output_dir>/orphan_release``: ``released`` (cleansed and ready to
    load) and ``held`` (still classified as ``orphan`` or ``duplicate_key``). Returns ``released``.
    """
    orders = scan_table(spark, data_dir, ORDERS.source)
    target_dir = target_dir or data_dir
    orphans_df = find_foreign_key_violations(
        orders, scan_table(spark, target_dir, CUSTOMERS.target), "customer_id"
    )
    pending_df = get_new_rows(
        orphans_df, scan_table(spark, target_dir, ORDERS.target), "order_id"
    )
    first_seen_df = (
        scan_table(spark, data_dir, CUSTOMERS.refresh)
        .groupBy("customer_id")
        .agg(F.min("refresh_date").alias("released_on"))
    )
    flagged_df = add_validation_flags(
        lookup(pending_df, first_seen_df, ["customer_id"], "left"), ORDERS.target
    )
    with staged(
        flagged_df.withColumn("has_parent", F.isnotnull("released_on"))
    ) as staged_df:
        classified_df = classify_rows(
            staged_df, "order_id", find_conflicting_keys(staged_df, "order_id")
        )
        classified_df = classified_df.select(
            *orders.columns, "released_on", "disposition"
        )
        is_loadable = F.col("disposition") == LOAD
        reports = {
            "released": cleanse(classified_df.filter(is_loadable), ORDERS).drop(
                "disposition"
            ),
            "held": classified_df.filter(~is_loadable),
        }
        output_path = new_output_path(spark, "orphan_release", output_dir)
        return write_reports(spark, reports, output_path)["released"]


def _run_strict_loads(
    df: DataFrame, config: LoadConfig, load_date: datetime | None
) -> DataFrame:
    results = load_strict_batches(df, config, "refresh_date", load_date)
    records = [
        {"refresh_date": day, **result.as_record()} for day, result in results.items()
    ]
    results_df = LOAD_LOG.extended(Field("refresh_date", "date")).frame(
        df.sparkSession, records
    )
    return results_df.select(
        "refresh_date",
        "return_code",
        "source_count",
        "target_count",
        "migrated_count",
        "rejected_count",
        "error_message",
    )

"""Audit reports for migration sign-off."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableferry.functions import parse_date
from tableferry.operators.metrics import combine_metrics, total
from tableferry.operators.ordering import sample_per_group
from tableferry.operators.profiling import count_rows
from tableferry.operators.reconciliation import join_target_values
from tableferry.plans.assessment import duplicate_groups
from tableferry.plans.retail import (
    REPORTING_CUSTOMERS,
    REPORTING_ORDERS,
    Entity,
    union_per_entity,
)
from tableferry.plans.validation import verdicts
from tableferry.plans.validation.sides import (
    read_loaded_parents,
    filter_loadable_rows,
    read_source_and_target,
)
from tableferry.sources.table import scan_table

_SECONDS_PER_DAY = 86_400
_REPORTED_FINDINGS = (
    "orphan_order",
    "lost_date",
    "lost_amount",
    "lost_email",
    "lost_phone",
)


def migration_report(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    expected_customer_rejects: int = verdicts.EXPECTED_CUSTOMER_REJECTS,
    expected_order_rejects: int = verdicts.EXPECTED_ORDER_REJECTS,
) -> DataFrame:
    """Return a one-row summary of row counts, duplicates, data loss and validation status."""
    common_args = (spark, data_dir, target_dir)
    finding_counts = (
        verdicts.customer_findings(*common_args)
        .select("finding")
        .union(verdicts.order_findings(*common_args).select("finding"))
        .agg(
            *(
                F.count_if(F.col("finding") == n).alias(f"{n}s")
                for n in _REPORTED_FINDINGS
            )
        )
    )
    validation_summary = verdicts.build_validation_summary(
        verdicts.compare_row_counts(*common_args),
        expected_customer_rejects,
        expected_order_rejects,
    )
    duplicate_counts = count_rows(
        duplicate_groups(spark, data_dir), "duplicate_customer_groups"
    )
    return combine_metrics(validation_summary, duplicate_counts, finding_counts).select(
        *("source_customers", "target_customers", "rejected_customers"),
        *("source_orders", "target_orders", "rejected_orders"),
        *duplicate_counts.columns,
        *finding_counts.columns,
        "validation_status",
    )


def load_history(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    max_missing_percent: int = 20,
) -> DataFrame:
    """Reconstruct the load history from load dates and flag incomplete loads.

    A loadable source row is expected in the first load after the day it is dated; rows without a
    parseable date are excluded. ``left_behind`` counts expected rows still missing from the target.
    A few are normal because of late-arriving rows and manual deletes. A load is flagged as
    ``stopped_midway`` if they exceed ``max_missing_percent`` of its ``due_count``.
    """

    def summarize_loads(entity: Entity) -> DataFrame:
        source, target = read_source_and_target(spark, data_dir, target_dir, entity)
        epoch_day = F.unix_date(parse_date(F.col(entity.date_column))).cast("bigint")
        due_from = F.timestamp_seconds((epoch_day + 1) * _SECONDS_PER_DAY).alias(
            "moment"
        )
        source_keys = source.select(
            *dict.fromkeys([entity.key, "customer_id"]), due_from
        )
        parents = read_loaded_parents(spark, target_dir or data_dir, entity)
        expected = filter_loadable_rows(source_keys, parents, entity).dropna(
            subset="moment"
        )
        daily_counts = (
            join_target_values(expected, target, entity.key, [], flags_only=True)
            .groupBy("moment")
            .agg(
                F.expr("count(*) AS due_count"),
                F.expr("count_if(loaded IS NULL) AS left_behind"),
            )
        )
        load_counts = target.groupBy("load_date").agg(F.count("*").alias("row_count"))
        # Only one row per day and per load remains, so an unpartitioned window is cheap.
        next_load_date = F.min("load_date").over(Window.orderBy(F.desc("moment")))
        return (
            load_counts.withColumn("moment", F.col("load_date"))
            .unionByName(daily_counts, allowMissingColumns=True)
            .withColumn("load_date", next_load_date)
            .dropna(subset="load_date")
            .groupBy("load_date")
            .agg(
                *(
                    total(name).alias(name)
                    for name in ("row_count", "due_count", "left_behind")
                )
            )
        )

    is_incomplete = 100 * F.col("left_behind") > max_missing_percent * F.col(
        "due_count"
    )
    return union_per_entity(summarize_loads).withColumn("stopped_midway", is_incomplete)


def orders_before_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded orders that predate customer signup, suggesting misparsed dates or wrong ids."""
    orders = scan_table(spark, data_dir, REPORTING_ORDERS)
    customers = scan_table(spark, data_dir, REPORTING_CUSTOMERS)
    return (
        orders.join(customers, "customer_id")
        .filter(F.col("order_date") < F.col("created_date"))
        .select("order_id", "customer_id", "order_date", "created_date")
        .withColumn("days_early", F.datediff("created_date", "order_date"))
    )


def sample_orders_for_review(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a random sample of loaded orders per status, deterministic for a given seed."""
    orders = scan_table(spark, data_dir, REPORTING_ORDERS).drop("load_date")
    return sample_per_group(orders, "order_status", "order_id", size, seed)

"""Validate a migration against expected reject counts or by reconciling every missing row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.operators.constraints import flag_rows
from tableferry.operators.joins import mark_matches
from tableferry.operators.metrics import combine_metrics
from tableferry.operators.reconciliation import (
    reconcile_row_counts,
    is_lost,
    join_target_values,
)
from tableferry.plans.retail import CUSTOMERS, ORDERS, Entity, union_per_entity
from tableferry.plans.validation.sides import read_source_and_target
from tableferry.sources.table import scan_table
from tableferry.sources.workspace import materialize, new_output_path, write_reports

# Reject counts agreed for the cutover: no customers and one known orphan order.
EXPECTED_CUSTOMER_REJECTS = 0
EXPECTED_ORDER_REJECTS = 1

PASS, FAIL = "PASS", "FAIL"


def validate_migration(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    output_dir: str | None = None,
    expected_customer_rejects: int = EXPECTED_CUSTOMER_REJECTS,
    expected_order_rejects: int = EXPECTED_ORDER_REJECTS,
) -> DataFrame:
    """Write all validation reports and return a PASS/FAIL summary.

    Validation passes if the row count differences equal the expected reject counts.
    Reports are written to a new directory under ``<output_dir>/validation``.
    """
    reports = write_validation_reports(spark, data_dir, target_dir, output_dir)
    return build_validation_summary(
        reports["row_counts"], expected_customer_rejects, expected_order_rejects
    )


def validation_explained(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return a summary that fails only on unexplained missing rows, regardless of reject counts.

    A missing row is explained by a duplicate key or, for orders, a customer that is not loaded.
    """
    return build_reconciliation_summary(spark, data_dir, target_dir).select(
        "missing_customers",
        "missing_orders",
        "orphan_orders",
        "duplicate_key_customers",
        "duplicate_key_orders",
        "validation_status",
    )


def build_reconciliation_summary(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return one row with both entities' ``reconcile_row_counts`` metrics and the overall status."""
    source_customers, target_customers = read_source_and_target(
        spark, data_dir, target_dir, CUSTOMERS
    )
    source_orders, target_orders = read_source_and_target(
        spark, data_dir, target_dir, ORDERS
    )
    flagged_orders = mark_matches(
        source_orders, target_customers, "customer_id", "has_customer", pack=True
    )
    metrics_df = combine_metrics(
        _add_entity_suffix(
            CUSTOMERS,
            reconcile_row_counts(source_customers, target_customers, "customer_id"),
        ),
        _add_entity_suffix(
            ORDERS,
            reconcile_row_counts(
                flagged_orders, target_orders, "order_id", ~F.col("has_customer")
            ),
        ),
    )
    is_complete = (F.col("missing_customers") == 0) & (F.col("missing_orders") == 0)
    return metrics_df.withColumn("validation_status", _validation_status(is_complete))


def write_reconciliation_summary(
    spark: SparkSession, data_dir: str, target_dir: str, output_dir: str | None
) -> DataFrame:
    """Write the summary to a new directory under ``<output_dir>/verdict`` and read it back."""
    path = new_output_path(spark, "verdict", output_dir)
    return materialize(build_reconciliation_summary(spark, data_dir, target_dir), path)


def build_validation_summary(
    counts_df: DataFrame, expected_customer_rejects: int, expected_order_rejects: int
) -> DataFrame:
    """Pivot the output of ``compare_row_counts`` into one row and add the validation status."""
    metric_columns = {
        "source": "source_count",
        "target": "target_count",
        "rejected": "difference",
    }

    def pivot_metric(name: str, entity: Entity) -> Column:
        value = F.when(F.col("entity") == entity.name, F.col(metric_columns[name]))
        return F.max(value).alias(f"{name}_{entity.name}")

    rejects_match_expected = (
        F.col("rejected_customers") == expected_customer_rejects
    ) & (F.col("rejected_orders") == expected_order_rejects)
    return counts_df.agg(
        *(
            pivot_metric(name, entity)
            for entity in (CUSTOMERS, ORDERS)
            for name in ("source", "target")
        ),
        *(pivot_metric("rejected", entity) for entity in (CUSTOMERS, ORDERS)),
    ).withColumn("validation_status", _validation_status(rejects_match_expected))


def write_validation_reports(
    spark: SparkSession, data_dir: str, target_dir: str | None, output_dir: str | None
) -> dict[str, DataFrame]:
    """Write the row counts and both entities' findings, and read them back."""
    reports = {
        "row_counts": compare_row_counts(spark, data_dir, target_dir),
        "customer_findings": customer_findings(spark, data_dir, target_dir),
        "order_findings": order_findings(spark, data_dir, target_dir),
    }
    return write_reports(
        spark, reports, new_output_path(spark, "validation", output_dir)
    )


def compare_row_counts(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Compare source and target row counts per entity, reading only Parquet metadata."""

    def count_rows(entity: Entity) -> DataFrame:
        source_df, target_df = read_source_and_target(
            spark, data_dir, target_dir, entity
        )
        return combine_metrics(
            source_df.agg(F.count("*").alias("source_count")),
            target_df.agg(F.count("*").alias("target_count")),
        )

    difference = F.col("source_count") - F.col("target_count")
    return union_per_entity(count_rows).withColumn("difference", difference)


def customer_findings(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Find missing customers and lost values in a single pass, with one row per ``finding``."""
    source_df, target_df = read_source_and_target(
        spark, data_dir, target_dir, CUSTOMERS
    )
    compared_columns = ["created_date", "email", "phone"]
    joined_df = join_target_values(
        source_df, target_df, "customer_id", compared_columns, flags_only=True
    )
    checks = {
        "missing_customer": F.isnull("loaded"),
        "lost_date": is_lost("created_date"),
        "lost_email": is_lost("email"),
        "lost_phone": is_lost("phone"),
    }
    return flag_rows(joined_df, source_df.columns, checks, "finding")


def order_findings(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Find missing orders, orphan orders and lost values, with one row per ``finding``."""
    source_df, target_df = read_source_and_target(spark, data_dir, target_dir, ORDERS)
    target_customers = scan_table(spark, target_dir or data_dir, CUSTOMERS.target)
    flagged_orders = mark_matches(
        source_df, target_customers, "customer_id", "has_customer", pack=True
    )
    joined_df = join_target_values(
        flagged_orders,
        target_df,
        "order_id",
        ["order_date", "order_amount"],
        flags_only=True,
    )
    checks = {
        "missing_order": F.isnull("loaded") & F.col("has_customer"),
        "orphan_order": ~F.col("has_customer"),
        "lost_date": is_lost("order_date"),
        "lost_amount": is_lost("order_amount"),
    }
    return flag_rows(joined_df, source_df.columns, checks, "finding")


def _add_entity_suffix(entity: Entity, metrics_df: DataFrame) -> DataFrame:
    return metrics_df.toDF(
        *(name.removesuffix("count") + entity.name for name in metrics_df.columns)
    )


def _validation_status(passed: Column) -> Column:
    return F.when(passed, PASS).otherwise(FAIL)

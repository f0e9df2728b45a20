"""Run the end-to-end migration and publish views for SQL users."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.operators.metrics import (
    union_with_labels,
    money_total,
    combine_metrics,
    total,
)
from tableferry.plans.assessment import assess_legacy_data
from tableferry.plans.loading.loads import load_entity
from tableferry.plans.reporting.summaries import (
    create_views,
    drop_views,
    qualified_view_name,
)
from tableferry.plans.retail import ENTITIES, ORDERS
from tableferry.plans.validation.verdicts import (
    PASS,
    write_validation_reports,
    write_reconciliation_summary,
)
from tableferry.plans.warehouse import Warehouse
from tableferry.sources.workspace import materialize, new_output_path


def run_migration(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    load_date: datetime | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Run the full migration from empty targets: assess, load, validate, and publish on PASS.

    All output is written under ``target_dir``. Views from a previous run are dropped first so that
    reports cannot read unvalidated rows. On FAIL they are not recreated, and row-level validation
    reports are written. If the customer load fails, the order load is skipped. Returns one row
    with the counts, validation status and published revenue.
    """
    target_dir = target_dir or new_output_path(spark, "warehouse")
    reports_dir = Warehouse(spark, target_dir).reports_dir
    assess_legacy_data(spark, data_dir, reports_dir)

    drop_views(spark, namespace)
    warehouse = Warehouse.create_empty(spark, target_dir)
    for entity in ENTITIES:
        if load_entity(warehouse, data_dir, entity, load_date).return_code:
            break

    validation_summary = write_reconciliation_summary(
        spark, data_dir, target_dir, reports_dir
    )
    if validation_summary.first().validation_status == PASS:
        create_views(spark, target_dir, namespace)
        order_summary = spark.table(qualified_view_name("order_summary", namespace))
        revenue = order_summary.agg(
            money_total("order_amount").alias("published_amount")
        )
        result = combine_metrics(validation_summary, revenue)
    else:
        write_validation_reports(spark, data_dir, target_dir, reports_dir)
        result = validation_summary.withColumn(
            "published_amount", F.lit(None).cast("decimal(38,2)")
        )
    return result.select(
        "source_customers",
        "target_customers",
        (F.col("source_customers") - F.col("target_customers")).alias(
            "rejected_customers"
        ),
        "source_orders",
        "target_orders",
        (F.col("source_orders") - F.col("target_orders")).alias("rejected_orders"),
        "orphan_orders",
        "validation_status",
        "published_amount",
    )


def publish_views(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Publish both summaries as views, then load pending orders into the underlying table.

    Returns each view's control totals ``before`` and ``after`` the load. These show that the two
    views are consistent and reflect table changes without being republished.
    """
    warehouse = Warehouse.open(spark, data_dir, target_dir)
    create_views(spark, warehouse.folder, namespace)
    totals_before = materialize(_compute_view_totals(spark, namespace))
    load_entity(warehouse, data_dir, ORDERS)
    totals_by_stage = union_with_labels(
        "stage",
        {"before": totals_before, "after": _compute_view_totals(spark, namespace)},
    )
    return totals_by_stage.select(
        "view_name", "stage", "row_count", "order_count", "total_amount"
    )


def _compute_view_totals(spark: SparkSession, namespace: str | None) -> DataFrame:
    measures = {
        "customer_summary": (total("total_orders"), money_total("total_order_amount")),
        "order_summary": (F.count("*"), money_total("order_amount")),
    }
    totals = {
        name: spark.table(qualified_view_name(name, namespace))
        .agg(F.count("*"), order_count, total_amount)
        .toDF("row_count", "order_count", "total_amount")
        for name, (order_count, total_amount) in measures.items()
    }
    return union_with_labels("view_name", totals)

"""Run the full data quality assessment as a single job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.operators.constraints import flag_rows
from tableferry.operators.joins import mark_matches
from tableferry.operators.metrics import combine_metrics
from tableferry.operators.profiling import count_rows
from tableferry.plans.assessment import findings, profiles
from tableferry.plans.retail import CUSTOMERS, ORDERS
from tableferry.session import run_concurrently
from tableferry.sources.table import scan_table
from tableferry.sources.workspace import new_output_path, write_reports


def assess_legacy_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assess both sources, write the profiles and findings, and return a single-row summary.

    Reports are written to a new directory under ``<output_dir>/assessment``. ``customer_findings``
    and ``order_findings`` hold each invalid raw row once per ``finding``, and each take one scan of
    their table. The summary is computed from the written reports, so it always matches them.
    """
    customers_df = scan_table(spark, data_dir, CUSTOMERS.source)
    orders_df = scan_table(spark, data_dir, ORDERS.source)
    customer_ids_df = findings.read_source_customer_ids(spark, data_dir)
    reports = {
        "phone_formats": findings.label_phones(customers_df),
        "duplicate_groups": findings.duplicate_groups(spark, data_dir),
        "customer_findings": _flag_customer_defects(customers_df),
        "order_findings": _flag_order_defects(orders_df, customer_ids_df),
    }
    output_path = new_output_path(spark, "assessment", output_dir)
    written_profiles, written_reports = run_concurrently(
        spark,
        lambda: profiles.write_profiles(spark, data_dir, output_path),
        lambda: write_reports(spark, reports, output_path),
    )
    return build_quality_summary(written_profiles | written_reports)


def build_quality_summary(reports: dict[str, DataFrame]) -> DataFrame:
    """Aggregate the assessment reports into a single row of totals."""

    def get_row_count(entity_name: str) -> Column:
        row_count = F.max(F.when(F.col("entity") == entity_name, F.col("row_count")))
        return row_count.alias(f"total_{entity_name}")

    def count_findings(finding: str) -> Column:
        return F.count_if(F.col("finding") == finding).alias(f"{finding}s")

    return combine_metrics(
        reports["null_profile"].agg(
            get_row_count(CUSTOMERS.name), get_row_count(ORDERS.name)
        ),
        count_rows(reports["duplicate_groups"], "duplicate_customer_groups"),
        reports["customer_findings"]
        .select("finding")
        .union(reports["order_findings"].select("finding"))
        .agg(
            count_findings("invalid_email"),
            count_findings("invalid_order_amount"),
            count_findings("invalid_order_date"),
            count_findings("invalid_created_date"),
            count_findings("orphan_order"),
        ),
    )


def _flag_customer_defects(customers_df: DataFrame) -> DataFrame:
    checks = {
        "invalid_email": findings.has_invalid_email(),
        "invalid_created_date": findings.has_invalid_date(CUSTOMERS),
    }
    return flag_rows(customers_df, customers_df.columns, checks, "finding")


def _flag_order_defects(orders_df: DataFrame, customer_ids_df: DataFrame) -> DataFrame:
    checks = {
        "invalid_order_amount": findings.has_invalid_amount(),
        "invalid_order_date": findings.has_invalid_date(ORDERS),
        "orphan_order": ~F.col("has_customer"),
    }
    flagged_df = mark_matches(
        orders_df, customer_ids_df, "customer_id", "has_customer", pack=True
    )
    return flag_rows(flagged_df, orders_df.columns, checks, "finding")

"""Find rows that violate, or would violate, a constraint of the reporting tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions import APPROVED_STATUSES, is_email
from tableferry.operators.constraints import (
    find_foreign_key_violations,
    flag_rows,
    measure_lengths,
    repeated_key_versions,
)
from tableferry.operators.metrics import union_with_labels
from tableferry.operators.profiling import count_nulls
from tableferry.plans.retail import (
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    Entity,
    union_per_entity,
)
from tableferry.sources.table import scan_table


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per refresh date in each column that the targets require."""

    def count_violations(entity: Entity) -> DataFrame:
        required = [
            name for name in entity.target.required if name in entity.refresh.columns
        ]
        return count_nulls(
            scan_table(spark, data_dir, entity.refresh), required, ["refresh_date"]
        )

    counts = union_with_labels(
        "table_name",
        {entity.refresh.name: count_violations(entity) for entity in ENTITIES},
    )
    return counts.withColumnRenamed("null_count", "violation_count")


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate source keys. ``version_count`` is 1 for exact copies, higher for conflicts."""
    return union_per_entity(
        lambda entity: repeated_key_versions(
            scan_table(spark, data_dir, entity.source), entity.key
        ).withColumnRenamed(entity.key, "row_key")
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded orders whose customer is no longer in the customer target."""
    orders = scan_table(spark, data_dir, ORDERS.target).drop("load_date")
    return find_foreign_key_violations(
        orders, scan_table(spark, data_dir, CUSTOMERS.target), "customer_id"
    )


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the raw text of the sources and refreshes fits its declared column widths."""
    specs = [spec for entity in ENTITIES for spec in (entity.source, entity.refresh)]
    return union_with_labels(
        "table_name",
        {
            s.name: measure_lengths(scan_table(spark, data_dir, s), s.widths)
            for s in specs
        },
    )


def check_target_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """List loaded emails, phones, states and statuses with an invalid format. Nulls are allowed."""
    violation_conditions = {
        CUSTOMERS: {
            "email": ~is_email(F.col("email")),
            "phone": ~F.col("phone").rlike(r"\A\([0-9]{3}\) [0-9]{3}-[0-9]{4}\z"),
            "state": ~F.col("state").rlike(r"\A[A-Z]{2}\z"),
        },
        ORDERS: {"order_status": ~F.col("order_status").isin(*APPROVED_STATUSES)},
    }

    def find_invalid_values(entity: Entity) -> DataFrame:
        df = scan_table(spark, data_dir, entity.target)
        columns = list(violation_conditions[entity])
        value = F.coalesce(
            *(F.when(F.col("column_name") == n, F.col(n)) for n in columns)
        )
        return flag_rows(
            df, [entity.key, *columns], violation_conditions[entity], "column_name"
        ).select(
            F.col(entity.key).alias("row_key"), "column_name", value.alias("bad_value")
        )

    return union_per_entity(find_invalid_values)

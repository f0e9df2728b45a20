"""Checks for lost values: non-null in the source (including blanks) but null in the target."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators.reconciliation import find_lost_values
from tableferry.plans.retail import CUSTOMERS, ORDERS, Entity, union_per_entity
from tableferry.plans.validation.sides import read_source_and_target


def lost_dates(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """List loaded customers and orders whose date became null in the target."""

    def find_lost_dates(entity: Entity) -> DataFrame:
        source, target = read_source_and_target(spark, data_dir, target_dir, entity)
        lost_df = find_lost_values(source, target, entity.key, entity.date_column)
        return lost_df.toDF("row_key", "source_date", "target_date")

    return union_per_entity(find_lost_dates)


def lost_amounts(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """List loaded orders whose amount became null in the target."""
    source, target = read_source_and_target(spark, data_dir, target_dir, ORDERS)
    return find_lost_values(source, target, "order_id", "order_amount")


def lost_emails(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """List loaded customers whose email became null in the target."""
    source, target = read_source_and_target(spark, data_dir, target_dir, CUSTOMERS)
    return find_lost_values(source, target, "customer_id", "email")


def lost_phones(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """List loaded customers whose phone number became null in the target."""
    source, target = read_source_and_target(spark, data_dir, target_dir, CUSTOMERS)
    return find_lost_values(source, target, "customer_id", "phone")

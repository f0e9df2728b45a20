"""Reports of legacy rows with data quality issues. Values are raw and duplicates are kept."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry import functions as rules
from tableferry.operators.constraints import flag_rows, stored_length
from tableferry.operators.joins import rows_without_parent
from tableferry.operators.profiling import is_unconvertible, find_duplicate_values
from tableferry.plans.retail import (
    CUSTOMERS,
    LEGACY_CUSTOMERS,
    LEGACY_ORDERS,
    ORDERS,
    Entity,
    union_per_entity,
)
from tableferry.sources.table import scan_table


def has_invalid_email() -> Column:
    """Check whether a customer's email is null or its untrimmed value fails the email pattern."""
    return F.isnull("email") | ~rules.is_email(F.col("email"))


def has_invalid_amount() -> Column:
    """Check whether an order's amount is present but not a plain number."""
    return is_unconvertible(F.col("order_amount"), rules.parse_decimal)


def has_invalid_date(entity: Entity) -> Column:
    """Check whether a row's date is present but cannot be parsed."""
    return is_unconvertible(F.col(entity.date_column), rules.parse_date)


def read_source_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct customer IDs from the source."""
    return (
        scan_table(spark, data_dir, LEGACY_CUSTOMERS).select("customer_id").distinct()
    )


def label_phones(customers_df: DataFrame) -> DataFrame:
    """Return each customer's raw phone number with its length and format label."""
    return customers_df.select(
        "customer_id",
        "phone",
        stored_length("phone").alias("phone_length"),
        rules.phone_layout(F.col("phone")).alias("phone_format"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source customers with the same full name and email, ignoring case and padding."""
    customers_df = scan_table(spark, data_dir, LEGACY_CUSTOMERS)
    return find_duplicate_values(customers_df, ["first_name", "last_name", "email"])


def invalid_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source customers whose email is missing or fails the basic pattern."""
    customers_df = scan_table(spark, data_dir, LEGACY_CUSTOMERS)
    return customers_df.filter(has_invalid_email()).select("customer_id", "email")


def phone_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every source phone number with its format and length, sorted by format."""
    labeled_df = label_phones(scan_table(spark, data_dir, LEGACY_CUSTOMERS))
    # Equal sort keys land in one partition, so add a tiebreaker to spread out duplicate IDs.
    indexed_df = labeled_df.withColumn("position", F.monotonically_increasing_id())
    return indexed_df.orderBy("phone_format", "customer_id", "position").drop(
        "position"
    )


def invalid_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source amounts that are not plain numbers, with the value that would be loaded.

    For example, ``$42.00`` is listed with a parsed ``loaded_amount`` and ``n/a`` with a null one.
    """
    orders_df = scan_table(spark, data_dir, LEGACY_ORDERS).filter(has_invalid_amount())
    parsed_amount = rules.parse_amount(F.col("order_amount"))
    return orders_df.select(
        "order_id", "order_amount", parsed_amount.alias("loaded_amount")
    )


def invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source sign-up and order dates that are present but cannot be parsed."""
    return union_per_entity(
        lambda entity: scan_table(spark, data_dir, entity.source)
        .filter(has_invalid_date(entity))
        .select(
            F.col(entity.key).alias("row_key"),
            F.col(entity.date_column).alias("raw_date"),
        )
    )


def source_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source orders whose customer is null or doesn't exist in the source."""
    orders_df = scan_table(spark, data_dir, LEGACY_ORDERS).select(
        "order_id", "customer_id"
    )
    return rows_without_parent(
        orders_df, read_source_customer_ids(spark, data_dir), "customer_id"
    )


def review_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag source rows that will load but need manual review, once per violated rule."""
    checks = {
        CUSTOMERS: {
            "missing_last_name": rules.is_missing(F.col("last_name")),
            "state_not_two_characters": F.length(rules.blank_to_null(F.col("state")))
            != 2,
        },
        ORDERS: {
            "status_not_approved": is_unconvertible(
                F.col("order_status"), rules.map_status
            )
        },
    }

    def flag_violations(entity: Entity) -> DataFrame:
        df = scan_table(spark, data_dir, entity.source)
        return flag_rows(
            df, [F.col(entity.key).alias("row_key")], checks[entity], "rule_name"
        )

    return union_per_entity(flag_violations)

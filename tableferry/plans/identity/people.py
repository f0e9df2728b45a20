"""Deterministic matching of loaded customers on first name, last name and email."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions import fold
from tableferry.operators.joins import lookup
from tableferry.operators.metrics import money_total, total
from tableferry.operators.spreading import aggregate_skew_aware, join_skew_aware
from tableferry.plans.reporting.summaries import compute_order_totals
from tableferry.plans.retail import REPORTING_CUSTOMERS, REPORTING_ORDERS
from tableferry.sources.table import scan_table
from tableferry.sources.workspace import materialize, new_output_path


def assign_person_ids(customers: DataFrame) -> DataFrame:
    """Add ``person_id``: the lowest id with the same names and email, ignoring case and padding.

    Customers without an email are never matched and keep their own id.
    """
    match_columns = (
        fold(F.col(name)).alias(name) for name in ("first_name", "last_name", "email")
    )
    keyed_df = customers.withColumn("identity", F.struct(*match_columns))
    duplicate_groups = (
        keyed_df.dropna(subset="email")
        .groupBy("identity")
        .agg(F.min("customer_id").alias("person_id"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    return lookup(keyed_df, duplicate_groups, ["identity"], "left").select(
        *customers.columns, F.coalesce("person_id", "customer_id").alias("person_id")
    )


def merge_duplicate_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one record per person, with orders aggregated across all their customer ids.

    The phone comes from the highest id that has one, as it is most likely current. The targets are
    not modified; the customer-to-person mapping is written under ``<output_dir>/person_map``.
    """
    customers = assign_person_ids(scan_table(spark, data_dir, REPORTING_CUSTOMERS))
    person_map = materialize(
        customers.select("customer_id", "person_id", "created_date", "phone"),
        new_output_path(spark, "person_map", output_dir),
    )
    order_totals = compute_order_totals(scan_table(spark, data_dir, REPORTING_ORDERS))
    return (
        person_map.join(order_totals, "customer_id", "left")
        .groupBy("person_id")
        .agg(
            F.count("*").alias("member_count"),
            F.min("created_date").alias("first_created_date"),
            F.max_by("phone", F.when(F.isnotnull("phone"), F.col("customer_id"))).alias(
                "phone"
            ),
            total("total_orders").alias("total_orders"),
            money_total("total_order_amount").alias("total_order_amount"),
        )
    )


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with the same person, date and amount, across all of that person's ids.

    Each duplicate is listed with its original, which is the order with the lowest id.
    """
    customers = assign_person_ids(scan_table(spark, data_dir, REPORTING_CUSTOMERS))
    dedup_keys = ["person_id", "order_date", "order_amount"]
    comparable_orders = (
        scan_table(spark, data_dir, REPORTING_ORDERS)
        .filter(F.isnotnull("order_date") & F.isnotnull("order_amount"))
        .select("order_id", "customer_id", "order_date", "order_amount")
    )
    person_map = customers.select("customer_id", "person_id")
    orders = materialize(join_skew_aware(comparable_orders, person_map, "customer_id"))
    originals = aggregate_skew_aware(
        orders,
        dedup_keys,
        F.min("order_id").alias("original_order_id"),
        F.min_by("customer_id", "order_id").alias("original_customer_id"),
        F.count("*").alias("entries"),
    ).filter(F.col("entries") > 1)
    return (
        lookup(orders, originals, dedup_keys)
        .filter(F.col("order_id") != F.col("original_order_id"))
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "order_amount",
            "original_order_id",
            "original_customer_id",
        )
    )

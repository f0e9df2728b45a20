"""Dry-run previews of the loads. No tables are modified."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions import full_name, register_sql_functions
from tableferry.operators.constraints import get_unique_key_rows
from tableferry.operators.disposition import (
    ALREADY_LOADED,
    DUPLICATE_KEY,
    LOAD,
    ORPHAN,
    plan_load,
)
from tableferry.operators.joins import get_new_rows, rows_with_parent
from tableferry.operators.profiling import count_rows
from tableferry.plans.mapping import cleanse
from tableferry.plans.reporting.summaries import summarize_customers
from tableferry.plans.retail import (
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    Entity,
    union_per_entity,
)
from tableferry.plans.validation.sides import (
    read_loaded_parents,
    read_source_and_target,
)
from tableferry.session import run_concurrently
from tableferry.sources.table import scan_table


def clean_new_customers(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Preview the cleansed values of the source customers that are not loaded yet."""
    name = full_name(F.col("first_name"), F.col("last_name"))
    return _clean_new_rows(spark, data_dir, target_dir, CUSTOMERS).withColumn(
        "customer_name", name
    )


def clean_new_orders(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Preview the typed date, amount and status of the source orders that are not loaded yet."""
    return _clean_new_rows(spark, data_dir, target_dir, ORDERS)


def row_disposition(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return each source row's disposition: whether it would load, or why it would be skipped."""

    def get_dispositions(entity: Entity) -> DataFrame:
        source, target = read_source_and_target(spark, data_dir, target_dir, entity)
        keys_df = source.select(*dict.fromkeys([entity.key, "customer_id"]))
        parents = read_loaded_parents(spark, target_dir or data_dir, entity)
        return plan_load(keys_df, target, entity.target, parents).select(
            F.col(entity.key).alias("row_key"), "customer_id", "disposition"
        )

    plans = run_concurrently(
        spark, *(partial(get_dispositions, entity) for entity in ENTITIES)
    )
    return union_per_entity(dict(zip(ENTITIES, plans)).get)


def pending_rows(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Count each entity's already loaded, orphan, duplicate-key and pending source rows."""
    dispositions = {name: name for name in (ALREADY_LOADED, ORPHAN, DUPLICATE_KEY)} | {
        "pending": LOAD
    }
    target_counts_df = union_per_entity(
        lambda entity: count_rows(
            scan_table(spark, target_dir or data_dir, entity.target)
        )
    )
    classified_df = row_disposition(spark, data_dir, target_dir)
    combined_df = classified_df.unionByName(target_counts_df, allowMissingColumns=True)
    return combined_df.groupBy("entity").agg(
        F.count("disposition").alias("source_count"),
        F.max("row_count").alias("target_count"),
        *(
            F.count_if(F.col("disposition") == value).alias(name)
            for name, value in dispositions.items()
        ),
    )


def legacy_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spend directly from the raw source tables.

    The results match what the customer summary will show after a migration into empty targets.
    """
    raw_customers = scan_table(spark, data_dir, CUSTOMERS.source)
    customers = cleanse(get_unique_key_rows(raw_customers, "customer_id"), CUSTOMERS)
    typed_orders = cleanse(scan_table(spark, data_dir, ORDERS.source), ORDERS)
    matched_orders = rows_with_parent(typed_orders, customers, "customer_id", pack=True)
    orders = get_unique_key_rows(matched_orders, "order_id")
    return summarize_customers(customers, orders).drop(
        "email", "phone", "city", "state"
    )


def sql_proper_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``proper_case`` for SQL users and apply it to the refreshed names and cities."""
    register_sql_functions(spark)
    query = """
        SELECT customer_id,
               proper_case(first_name) AS proper_first_name,
               proper_case(last_name) AS proper_last_name,
               proper_case(city) AS proper_city
        FROM {customers}
    """
    return spark.sql(query, customers=scan_table(spark, data_dir, CUSTOMERS.refresh))


def sql_format_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``format_phone`` for SQL users and apply it to the refreshed phone numbers."""
    register_sql_functions(spark)
    query = "SELECT customer_id, phone, format_phone(phone) AS formatted_phone FROM {customers}"
    return spark.sql(query, customers=scan_table(spark, data_dir, CUSTOMERS.refresh))


def _clean_new_rows(
    spark: SparkSession, data_dir: str, target_dir: str | None, entity: Entity
) -> DataFrame:
    source, target = read_source_and_target(spark, data_dir, target_dir, entity)
    return cleanse(get_new_rows(source, target, entity.key), entity)

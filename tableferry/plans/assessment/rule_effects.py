"""Impact analysis of the cleansing rules, so that they can be approved before a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions import (
    blank_to_null,
    clean_state,
    map_status,
    nearest_status,
    repair_date,
)
from tableferry.operators.joins import lookup
from tableferry.operators.profiling import measure_rule_impact, value_distribution
from tableferry.plans.assessment.findings import invalid_dates
from tableferry.plans.mapping import build_column_mapping
from tableferry.plans.retail import LEGACY_CUSTOMERS, LEGACY_ORDERS, union_per_entity
from tableferry.sources.table import scan_table


def cleansing_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the source values that the mapping keeps, rewrites, defaults or nulls."""
    return union_per_entity(
        lambda e: measure_rule_impact(
            scan_table(spark, data_dir, e.source), build_column_mapping(e)
        )
    )


def state_truncation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which free-text states are truncated to two characters, and which codes collide."""
    state_text = F.upper(blank_to_null(F.col("state"))).alias("state_text")
    states_df = (
        scan_table(spark, data_dir, LEGACY_CUSTOMERS).select(state_text).dropna()
    )
    counts_df = value_distribution(states_df, "state_text").withColumns(
        {
            "state_code": clean_state(F.col("state_text")),
            "truncated": F.length("state_text") > 2,
        }
    )
    collisions_df = counts_df.groupBy("state_code").agg(
        F.count("*").alias("texts_sharing_code")
    )
    return lookup(counts_df, collisions_df, ["state_code"]).select(
        "state_text", "state_code", "row_count", "truncated", "texts_sharing_code"
    )


def suggest_status_mapping(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Suggest an approved status for each source status that would be loaded as null.

    Accepted suggestions can be passed to ``map_status`` as its mapping.
    """
    status = F.col("order_status")
    unmapped_df = scan_table(spark, data_dir, LEGACY_ORDERS).filter(
        map_status(status).isNull()
    )
    statuses_df = unmapped_df.select(
        F.lower(blank_to_null(status)).alias("status_text")
    ).dropna()
    return (
        value_distribution(statuses_df, "status_text")
        .withColumn("nearest", nearest_status(F.col("status_text"), max_edits))
        .select(
            "status_text",
            "row_count",
            "nearest.suggested_status",
            "nearest.edit_distance",
        )
    )


def suggest_date_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a repair for each invalid source date that lenient parsing can recover.

    ``reading`` names the assumption behind each suggestion, so that it can be accepted or rejected.
    """
    repairs_df = invalid_dates(spark, data_dir).withColumn(
        "repair", repair_date(F.col("raw_date"))
    )
    return repairs_df.filter(F.isnotnull("repair")).select(
        "entity", "row_key", "raw_date", "repair.*"
    )

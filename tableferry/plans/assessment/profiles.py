"""Column profiles of the raw legacy data. Counts include duplicate rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableferry.functions import date_layout, parse_date
from tableferry.operators.profiling import (
    count_blanks,
    count_nulls,
    count_shapes,
    normalize_case_and_padding,
    summarize_missingness,
    value_distribution,
)
from tableferry.operators.sketches import estimate_distinct, estimate_frequent_values
from tableferry.plans.retail import (
    CUSTOMERS,
    ENTITIES,
    LEGACY_CUSTOMERS,
    LEGACY_ORDERS,
    ORDERS,
    Entity,
    union_per_entity,
)
from tableferry.sources.table import scan_table
from tableferry.sources.workspace import materialize, scratch_folder, write_reports

# Dates and amounts are excluded because their blanks are reported as invalid values.
_FREE_TEXT_COLUMNS = {
    CUSTOMERS: ("first_name", "last_name", "email", "phone", "city", "state"),
    ORDERS: ("order_status",),
}


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in both source tables and the nulls in each non-key column."""
    return union_per_entity(
        lambda e: count_nulls(scan_table(spark, data_dir, e.source), e.details)
    )


def blank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null free-text values that are empty or contain only spaces."""
    return union_per_entity(
        lambda e: count_blanks(
            scan_table(spark, data_dir, e.source), _FREE_TEXT_COLUMNS[e]
        )
    )


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw order status value, most frequent first.

    ``folded_count`` is the total across values that differ only in case and trailing spaces.
    """
    return _count_status_variants(scan_table(spark, data_dir, LEGACY_ORDERS))


def write_profiles(
    spark: SparkSession, data_dir: str, output_path: str
) -> dict[str, DataFrame]:
    """Write the null, blank and status profiles from one scan per source, and read them back."""
    with scratch_folder(spark) as scratch_dir:
        summaries = {}
        for entity in ENTITIES:
            source_df = scan_table(spark, data_dir, entity.source)
            summary_df = summarize_missingness(
                source_df, entity.details, exact=["order_status"]
            )
            summaries[entity] = materialize(summary_df, f"{scratch_dir}/{entity.name}")
        profiles = {
            "null_profile": union_per_entity(
                lambda e: count_nulls(summaries[e], e.details)
            ),
            "blank_profile": union_per_entity(
                lambda e: count_blanks(summaries[e], _FREE_TEXT_COLUMNS[e])
            ),
            "status_distribution": _count_status_variants(summaries[ORDERS]),
        }
        return write_reports(spark, profiles, output_path)


def _count_status_variants(orders_df: DataFrame) -> DataFrame:
    status_counts_df = value_distribution(orders_df, "order_status")
    status_window = Window.partitionBy(
        normalize_case_and_padding(F.col("order_status"))
    )
    return status_counts_df.select(
        "order_status",
        F.col("row_count").alias("status_count"),
        F.sum("row_count").over(status_window).alias("folded_count"),
    ).orderBy(F.desc("status_count"), "order_status")


def date_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, valid and ambiguous source dates for each date format.

    A date is ambiguous if it was parsed month-first but is a different valid date day-first.
    """

    def count_date_formats(entity: Entity) -> DataFrame:
        # Dates have low cardinality, so parse each distinct string only once.
        counts_df = value_distribution(
            scan_table(spark, data_dir, entity.source), entity.date_column
        )
        raw_date = F.col(entity.date_column)
        parsed_date = F.col("day")
        row_count = F.col("row_count")
        is_swappable = (F.day(parsed_date) <= 12) & (
            F.day(parsed_date) != F.month(parsed_date)
        )
        is_ambiguous = (F.col("date_shape") == "M/d/yyyy") & is_swappable
        return (
            counts_df.withColumns(
                {"date_shape": date_layout(raw_date), "day": parse_date(raw_date)}
            )
            .groupBy("date_shape")
            .agg(
                F.sum(row_count).alias("row_count"),
                F.sum(F.when(parsed_date.isNotNull(), row_count).otherwise(0)).alias(
                    "valid_count"
                ),
                F.sum(F.when(is_ambiguous, row_count).otherwise(0)).alias(
                    "ambiguous_count"
                ),
            )
        )

    return union_per_entity(count_date_formats)


def value_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the format patterns of phone numbers, dates and amounts, with an example of each."""
    customers_df = scan_table(spark, data_dir, LEGACY_CUSTOMERS)
    orders_df = scan_table(spark, data_dir, LEGACY_ORDERS)
    return count_shapes(customers_df, ["phone", "created_date"]).unionByName(
        count_shapes(orders_df, ["order_date", "order_amount"])
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source column's cardinality to identify keys and categorical columns."""
    return union_per_entity(
        lambda e: estimate_distinct(
            scan_table(spark, data_dir, e.source), e.source.columns
        )
    )


def approx_heavy_customers(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find heavy hitters: catch-all accounts with enough orders to skew reports.

    Includes every customer with at least ``min_share`` of the orders, and none below 80% of that
    threshold.
    """
    orders_df = scan_table(spark, data_dir, LEGACY_ORDERS).dropna(subset="customer_id")
    heavy_hitters_df = estimate_frequent_values(
        orders_df, "customer_id", 0.9 * min_share
    )
    return heavy_hitters_df.withColumnRenamed("estimate", "order_estimate")

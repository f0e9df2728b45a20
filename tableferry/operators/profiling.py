"""Data profiling and data quality checks for raw tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions import fold, is_blank, value_shape
from tableferry.operators.metrics import aggregate_per_column, total

# The number of input rows represented by each row of a missingness summary.
WEIGHT_COLUMN = "_outlined_rows"


def count_rows(df: DataFrame, output_column: str = "row_count") -> DataFrame:
    """Return the row count as a lazily evaluated single-row DataFrame."""
    return df.agg(F.count("*").alias(output_column))


def summarize_missingness(
    df: DataFrame, columns: Sequence[str], exact: Sequence[str] = ()
) -> DataFrame:
    """Group rows by their pattern of null, blank and filled values, with counts in ``WEIGHT_COLUMN``.

    Columns in ``exact`` keep their values. The null, blank and value counts below return the same
    results for the summary as for the original table, so they can share a single scan.
    """

    def classify_missingness(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.when(is_blank(text), "").when(text.isNotNull(), "filled").alias(name)

    group_columns = (
        name if name in exact else classify_missingness(name) for name in columns
    )
    return df.groupBy(*group_columns).agg(F.count("*").alias(WEIGHT_COLUMN))


def count_nulls(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` and ``null_count`` for each column."""
    return aggregate_per_column(
        df,
        columns,
        lambda name: {
            "row_count": _weighted_count(df),
            "null_count": _weighted_count(df, F.isnull(name)),
        },
        group_by,
    )


def count_blanks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``blank_count``: non-null values that are empty or contain only spaces."""
    return aggregate_per_column(
        df,
        columns,
        lambda name: {"blank_count": _weighted_count(df, is_blank(F.col(name)))},
    )


def find_duplicate_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find duplicate value combinations, ignoring case and padding. Nulls compare as equal."""
    normalized_columns = [
        fold(F.col(name)).alias(f"{name}_normalized") for name in columns
    ]
    counts_df = df.groupBy(*normalized_columns).agg(
        F.count("*").alias("duplicate_count")
    )
    return counts_df.filter(F.col("duplicate_count") > 1)


def value_distribution(
    df: DataFrame, column: str, fold_case: bool = False
) -> DataFrame:
    """Return the ``row_count`` for each value. ``fold_case`` ignores case and trailing spaces."""
    value = normalize_case_and_padding(F.col(column)) if fold_case else F.col(column)
    return df.groupBy(value.alias(column)).agg(_weighted_count(df).alias("row_count"))


def normalize_case_and_padding(text: Column) -> Column:
    """Lowercase and trim trailing spaces to match case-insensitive database comparisons."""
    return F.lower(F.rtrim(text))


def is_unconvertible(raw_value: Column, convert: Callable[[Column], Column]) -> Column:
    """Check whether ``convert`` returns null for a non-null value."""
    return raw_value.isNotNull() & convert(raw_value).isNull()


def count_shapes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count, distinct count and minimum value per column and ``value_shape``."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value").dropna(
        subset="value"
    )
    # Aggregate by value first to compute each shape once per distinct value instead of per row.
    return (
        unpivoted_df.groupBy("column_name", "value")
        .agg(F.count("*").alias("copies"))
        .groupBy("column_name", value_shape(F.col("value")).alias("value_shape"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_count"),
            F.min("value").alias("example"),
        )
    )


def measure_rule_impact(df: DataFrame, mapping: Mapping[str, Column]) -> DataFrame:
    """Count the defaulted, null, lost, unchanged and changed values for each column's cleansing rule."""
    outcomes = ("defaulted", "null", "lost", "unchanged", "changed")

    def classify_outcome(name: str) -> Column:
        raw_value = F.col(name)
        clean_value = F.col(f"clean_{name}")
        return (
            F.when(
                clean_value.isNull(),
                F.when(raw_value.isNull(), "null").otherwise("lost"),
            )
            .when(raw_value.isNull() | is_blank(raw_value), "defaulted")
            .when(clean_value == raw_value, "unchanged")
            .otherwise("changed")
        )

    cleansed_df = df.withColumns(
        {f"clean_{name}": rule.cast("string") for name, rule in mapping.items()}
    )
    return aggregate_per_column(
        cleansed_df.select(*(classify_outcome(name).alias(name) for name in mapping)),
        list(mapping),
        lambda name: {
            f"{outcome}_count": F.count_if(F.col(name) == outcome)
            for outcome in outcomes
        },
    )


def _weighted_count(df: DataFrame, condition: Column | bool = True) -> Column:
    """Count rows matching a condition, weighted by ``WEIGHT_COLUMN`` if present."""
    condition = F.lit(condition)
    if WEIGHT_COLUMN in df.columns:
        return total(F.when(condition, F.col(WEIGHT_COLUMN)))
    return F.count_if(condition)

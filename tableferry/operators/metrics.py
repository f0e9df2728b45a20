"""Aggregation helpers shared by profiles and reports."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def total(column: Column | str) -> Column:
    """Sum an integer column, returning 0 if there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def money_total(column: str) -> Column:
    """Sum non-null amounts exactly as ``decimal(38,2)``, returning 0 if there are none."""
    return money_or_zero(F.sum(F.col(column).cast("decimal(38,2)")))


def money_or_zero(amount: Column) -> Column:
    """Cast a monetary amount to ``decimal(38,2)``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast("decimal(38,2)")


def union_with_labels(
    label_column: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames with the same schema, prepending each one's label as ``label_column``."""
    labeled_dfs = (
        df.select(F.lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def combine_metrics(*metric_dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row, without a join."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    return union_df.selectExpr(
        *(f"max(`{name}`) AS `{name}`" for name in union_df.columns)
    )


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, Column]],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate columns in one scan, returning a row per ``column_name`` and ``group_by`` group.

    ``build_aggregates`` returns the named aggregate expressions for a column. Results are
    unpivoted after aggregation, so input rows are never multiplied by the number of columns.
    """
    metric_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            *(expr.alias(metric) for metric, expr in build_aggregates(name).items()),
        )
        for name in columns
    ]
    aggregated_df = df.groupBy(*group_by).agg(
        F.array(*metric_structs).alias("_measured")
    )
    return aggregated_df.select(*group_by, F.inline("_measured"))


def compute_subtotals(
    df: DataFrame,
    grouping_sets: Mapping[str, Sequence[str]],
    aggregates: Sequence[Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate over named grouping sets, with each set's name in ``grouping_level``.

    Every set also includes the ``within`` columns. An empty set produces a row even for empty
    input. That row comes from an all-null placeholder, so aggregates must count a column, not ``*``.
    """
    columns = list(
        dict.fromkeys(name for names in grouping_sets.values() for name in names)
    )
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select()
    padded_df = df.withColumn("_real", F.lit(1)).unionByName(
        placeholder_df, allowMissingColumns=True
    )

    def get_grouping_id(names: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in names
        )

    level = F.coalesce(
        *(
            F.when(F.col("_id") == get_grouping_id(names), label)
            for label, names in grouping_sets.items()
        )
    )
    return (
        padded_df.groupingSets(
            [[*within, *names] for names in grouping_sets.values()], *within, *columns
        )
        .agg(*aggregates, F.grouping_id().alias("_id"), F.count("_real").alias("_rows"))
        .filter((F.col("_rows") > 0) | (F.col("_id") == get_grouping_id([])))
        .select(level.alias("grouping_level"), "*")
        .drop("_id", "_rows")
    )

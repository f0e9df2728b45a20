"""Database-style constraint checks for DataFrames."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.operators.joins import lookup, rows_without_parent
from tableferry.operators.metrics import aggregate_per_column, combine_metrics
from tableferry.operators.spreading import aggregate_skew_aware
from tableferry.sources.spec import TableSpec


def stored_length(column: Column | str) -> Column:
    """Return the string length without trailing spaces, which don't count towards a width limit."""
    return F.length(F.rtrim(column))


def exceeds_widths(mapping: Mapping[str, Column], widths: Mapping[str, int]) -> Column:
    """Return a non-null flag for whether any column exceeds its width after applying ``mapping``."""
    too_long = (
        stored_length(mapping.get(name, name)) > width for name, width in widths.items()
    )
    return F.coalesce(reduce(operator.or_, too_long, F.lit(False)), F.lit(False))


def measure_lengths(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Return each column's declared width, maximum length and number of length violations."""
    return aggregate_per_column(
        df,
        list(widths),
        lambda name: {
            "declared_width": F.lit(widths[name]),
            "max_length": F.max(stored_length(name)),
            "violation_count": F.count_if(stored_length(name) > widths[name]),
        },
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    return aggregate_skew_aware(df, [key], F.expr("count(*) AS row_count")).filter(
        "row_count > 1"
    )


def get_unique_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs exactly once."""
    first_values = (F.first(name).alias(name) for name in df.columns if name != key)
    counts_df = aggregate_skew_aware(
        df, [key], F.count("*").alias("_copies"), *first_values
    )
    return counts_df.filter(F.col("_copies") == 1).select(df.columns)


def repeated_key_versions(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys with their total (``row_count``) and distinct (``version_count``) rows.

    Duplicates are first detected by key, so full rows are compared only for duplicate keys.
    """
    duplicates_df = lookup(df, find_duplicate_keys(df, key), [key], "left_semi")
    versions_df = duplicates_df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return versions_df.groupBy(key).agg(
        F.sum("_copies").alias("row_count"), F.count("*").alias("version_count")
    )


def find_foreign_key_violations(
    children: DataFrame, parents: DataFrame, on: str
) -> DataFrame:
    """Return the rows that violate a foreign key. As in SQL, a null key is not a violation."""
    return rows_without_parent(children.filter(F.col(on).isNotNull()), parents, on)


def flag_rows(
    df: DataFrame,
    keep_cols: Sequence[Column | str],
    rules: Mapping[str, Column],
    label_col: str,
) -> DataFrame:
    """Return one row per input row and matching rule, with ``keep_cols`` and the rule's name."""
    flags = F.array(*(F.when(condition, name) for name, condition in rules.items()))
    return df.select(*keep_cols, F.explode(flags).alias(label_col)).filter(
        F.col(label_col).isNotNull()
    )


def find_violations(
    df: DataFrame, spec: TableSpec, parents: DataFrame | None = None
) -> dict[str, int]:
    """Check all of a table's constraints in one action and return a count for each violated one.

    Key violations are counted per distinct key, all others per row. The foreign key is checked
    only if ``parents`` is given.
    """
    column_checks = [
        f"count_if(`{name}` IS NULL) AS `{name} is null`" for name in spec.required
    ] + [
        f"count_if(length(rtrim(`{name}`)) > {width}) AS `{name} exceeds {width} characters`"
        for name, width in spec.widths.items()
    ]
    metric_dfs = [df.selectExpr(*column_checks)] if column_checks else []
    if spec.key:
        duplicate_keys = find_duplicate_keys(df, spec.key)
        metric_dfs.append(
            duplicate_keys.selectExpr(
                f"count(*) AS `primary key {spec.key} is repeated`"
            )
        )
    if spec.parent_key and parents is not None:
        foreign_keys = df.select(spec.parent_key).dropna().distinct()
        orphan_keys = foreign_keys.join(parents, spec.parent_key, "left_anti")
        metric_dfs.append(
            orphan_keys.selectExpr(
                f"count(*) AS `foreign key {spec.parent_key} is unknown`"
            )
        )
    if not metric_dfs:
        return {}
    violation_counts = combine_metrics(*metric_dfs).first().asDict()
    return {
        constraint: count for constraint, count in violation_counts.items() if count
    }


class ConstraintError(ValueError):
    """Raised when rows violate the constraints of their target table."""

    def __init__(self, spec: TableSpec, violations: Mapping[str, int]) -> None:
        details = "; ".join(f"{name} ({count}x)" for name, count in violations.items())
        super().__init__(f"{spec.name}: {details}")
        self.violations = dict(violations)


def enforce_constraints(
    df: DataFrame, spec: TableSpec, parents: DataFrame | None = None
) -> None:
    """Raise ``ConstraintError`` unless the rows meet all of the table's constraints."""
    violations = find_violations(df, spec, parents)
    if violations:
        raise ConstraintError(spec, violations)

"""Skew-tolerant lookup joins that let Spark split a hot key across many tasks.

Spark uses a broadcast join when one side is small enough. Otherwise adaptive query execution splits
skewed partitions of the left side. The right side cannot be split in these joins, so its keys must
be unique.

Full-table lookups can ``pack`` the right side: its keys are then scanned eagerly, and broadcast as
an exact bitset if that is small enough. If it is not, but either the matching or the non-matching
keys are few, a broadcast prefilter resolves most rows without a shuffle and only the rest are
joined. Every strategy returns the same rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.operators.bitsets import (
    can_use_bitset,
    mark_bitset_matches,
    mark_possible_matches,
    find_minority_keys,
)

_RANGE_BITS = 7


def lookup(
    rows: DataFrame, keyed: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a table with few rows per key, such as an aggregate, splitting hot keys.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream relies on its partitioning. An adjacent aggregation on the same keys breaks one of
    these conditions, so the partitioning is hidden before and after the join, at the cost of an
    extra shuffle in that case.
    """
    return hide_partitioning(rows.join(hide_partitioning(keyed, on), list(on), how), on)


def mark_matches(
    rows: DataFrame,
    keyed: DataFrame,
    on: str,
    flag_col: str,
    pack: bool = False,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add a non-null ``flag_col`` indicating whether the row's key is in ``keyed``.

    ``keyed`` must be unique on the join key. ``origin`` is a cheap-to-scan table containing every
    key in ``rows``. If it is given, the rows are prefiltered where possible.
    """
    if pack and can_use_bitset(rows, keyed, on):
        return mark_bitset_matches(rows, keyed, on, flag_col)
    if origin is not None and (prefilter := find_minority_keys(origin, keyed, on)):
        return _mark_matches_with_prefilter(rows, keyed, on, flag_col, *prefilter)
    keys_df = keyed.select(on, F.lit(True).alias(flag_col))
    return lookup(rows, keys_df, [on], "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def filter_by_keys(large_df: DataFrame, rows: DataFrame, on: str) -> DataFrame:
    """Filter a large table to the keys present in ``rows``, using a semi join.

    The large table is on the left, where it is scanned but not shuffled as long as ``rows`` is
    small. The cost of joining with the result then scales with the size of ``rows``.
    """
    return large_df.join(rows.select(on).distinct(), on, "left_semi")


def build_key_range_filter(rows: DataFrame, key: str) -> Column:
    """Build a predicate of at most 129 ranges that covers every integer key in ``rows``.

    Parquet checks it against each row group's min/max statistics, so for a table sorted by the key
    only the overlapping row groups are read.
    """
    min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    bucket = F.shiftright(key, max((max_key - min_key).bit_length() - _RANGE_BITS, 0))
    ranges = (
        rows.dropna(subset=key).groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    return F.expr(
        " OR ".join(
            f"(`{key}` >= {low} AND `{key}` <= {high})" for _, low, high in ranges
        )
    )


def find_unmatched_rows(rows: DataFrame, keyed: DataFrame, on: str) -> DataFrame:
    """Return a full table's rows whose key is null or not in ``keyed``, minimising the shuffle."""
    if can_use_bitset(rows, keyed, on):
        return (
            mark_bitset_matches(rows, keyed, on, "_found")
            .filter("NOT _found")
            .drop("_found")
        )
    if prefilter := find_minority_keys(rows, keyed, on):
        return (
            _mark_matches_with_prefilter(rows, keyed, on, "_found", *prefilter)
            .filter("NOT _found")
            .drop("_found")
        )
    return rows.join(keyed.select(on), on, "left_anti")


def get_new_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the source rows whose key is not null and not in the target. Duplicates are kept."""
    return source.filter(F.col(key).isNotNull()).join(
        target.select(key), key, "left_anti"
    )


def rows_with_parent(
    children: DataFrame, parents: DataFrame, on: str, pack: bool = False
) -> DataFrame:
    """Return the rows whose parent exists."""
    if pack and can_use_bitset(children, parents, on):
        return (
            mark_bitset_matches(children, parents, on, "_found")
            .filter("_found")
            .select(children.columns)
        )
    return lookup(children, parents.select(on), [on], "left_semi").select(
        children.columns
    )


def rows_without_parent(children: DataFrame, parents: DataFrame, on: str) -> DataFrame:
    """Return the rows whose foreign key is null or has no matching parent."""
    return lookup(children, parents.select(on), [on], "left_anti").select(
        children.columns
    )


def hide_partitioning(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap the keys in a no-op expression so that Spark's planner loses their partitioning."""
    return rows.withColumns({key: F.greatest(key, key) for key in keys})


def _mark_matches_with_prefilter(
    rows: DataFrame,
    keyed: DataFrame,
    on: str,
    flag_col: str,
    minority_keys: DataFrame,
    others_match: bool,
) -> DataFrame:
    """Join only the rows that may have a minority key; the flag for the rest is already known."""
    flagged_df = mark_possible_matches(rows, minority_keys, on, "_suspect")
    joined_df = mark_matches(flagged_df.filter("_suspect"), keyed, on, flag_col)
    resolved_df = flagged_df.filter("NOT _suspect").withColumn(
        flag_col, F.isnotnull(on) & F.lit(others_match)
    )
    return joined_df.unionByName(resolved_df).drop("_suspect")

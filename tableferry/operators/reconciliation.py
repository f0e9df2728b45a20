"""Reconcile a source with its target using only keys and null checks.

These checks deliberately avoid the load's cleansing rules and classification logic, since reusing
that code would reproduce its bugs.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.operators.bitsets import can_use_bitset, mark_bitset_matches
from tableferry.operators.joins import hide_partitioning
from tableferry.operators.metrics import total
from tableferry.operators.spreading import aggregate_skew_aware


def reconcile_row_counts(
    source: DataFrame,
    target: DataFrame,
    key: str,
    orphan_condition: Column | None = None,
) -> DataFrame:
    """Return one row with source and target counts and a breakdown of source rows by outcome.

    ``migrated_count`` counts rows whose key is in the target. ``orphan_count`` counts rows matching
    ``orphan_condition``, whether loaded or not. Of the remaining unmatched rows with non-null keys,
    ``duplicate_key_count`` counts those that share a key and ``missing_count`` counts the
    unexplained remainder. Requires one shuffle of the keys.
    """
    is_orphan = F.lit(False) if orphan_condition is None else orphan_condition
    union_df = source.select(key, is_orphan.alias("orphan")).unionByName(
        target.select(key), allowMissingColumns=True
    )
    key_counts_df = aggregate_skew_aware(
        union_df,
        [key],
        F.count("orphan").alias("delivered"),
        F.count_if(~F.col("orphan")).alias("eligible"),
        F.count_if(F.isnull("orphan")).alias("stored"),
    )
    eligible_count = F.col("eligible")
    has_key = F.col(key).isNotNull()
    is_matched = has_key & (F.col("stored") > 0)
    is_unmatched = has_key & (F.col("stored") == 0)
    return key_counts_df.agg(
        total("delivered").alias("source_count"),
        total("stored").alias("target_count"),
        total(F.when(is_matched, F.col("delivered"))).alias("migrated_count"),
        total(F.col("delivered") - eligible_count).alias("orphan_count"),
        total(F.when(is_unmatched & (eligible_count > 1), eligible_count)).alias(
            "duplicate_key_count"
        ),
        F.count_if(is_unmatched & (eligible_count == 1)).alias("missing_count"),
    )


def join_target_values(
    source: DataFrame,
    target: DataFrame,
    key: str,
    columns: Sequence[str],
    flags_only: bool = False,
) -> DataFrame:
    """Left join the target, adding ``loaded`` (true or null) and ``target_<name>`` for each column.

    With ``flags_only``, non-null target values are replaced with true. The flags are then broadcast
    as bitsets when small enough, which avoids shuffling the source.
    """
    target_columns = (F.col(name).alias(f"target_{name}") for name in columns)
    lookup_df = target.select(key, F.lit(True).alias("loaded"), *target_columns)
    if not flags_only:
        return source.join(lookup_df, key, "left")
    flag_columns = lookup_df.drop(key).columns
    if not can_use_bitset(source, target, key):
        not_null_flags = {
            flag: F.when(F.isnotnull(flag), True) for flag in flag_columns
        }
        return source.join(lookup_df.withColumns(not_null_flags), key, "left")
    for flag in flag_columns:
        source = mark_bitset_matches(
            source, lookup_df.filter(F.isnotnull(flag)), key, flag
        )
    return source.withColumns(
        {flag: F.when(F.col(flag), True) for flag in flag_columns}
    )


def is_lost(column: str) -> Column:
    """Check whether a non-null value was loaded as null. Expects ``join_target_values`` output."""
    return F.col("loaded") & F.isnotnull(column) & F.isnull(f"target_{column}")


def find_lost_values(
    source: DataFrame, target: DataFrame, key: str, column: str
) -> DataFrame:
    """Return the key, ``source_<column>`` and ``target_<column>`` for non-null values loaded as null.

    Spark optimizes this to an inner join and pushes both null predicates down to the scans.
    """
    lost_df = join_target_values(source, target, key, [column]).filter(is_lost(column))
    return lost_df.select(
        key, F.col(column).alias(f"source_{column}"), f"target_{column}"
    )


def find_target_only_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return target rows whose key is not in the source."""
    return target.join(source.select(key).distinct(), key, "left_anti")


def find_value_mismatches(
    expected_df: DataFrame, target: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return a row per matched key and differing column (null-safe), with both values as strings."""
    matched_df = hide_partitioning(
        join_target_values(expected_df, target, key, columns).filter("loaded"), [key]
    )
    column_pairs = {name: (F.col(name), F.col(f"target_{name}")) for name in columns}
    return list_differences(
        matched_df, [key], column_pairs, ("expected_value", "target_value")
    )


def list_differences(
    df: DataFrame,
    id_columns: Sequence[str],
    column_pairs: Mapping[str, tuple[Column, Column]],
    value_aliases: tuple[str, str],
) -> DataFrame:
    """Return a row per differing pair with ``id_columns``, ``column_name`` and both values as strings."""
    diff_structs = [
        F.when(
            ~pair[0].eqNullSafe(pair[1]),
            F.struct(
                F.lit(name).alias("column_name"),
                *(
                    value.cast("string").alias(alias)
                    for value, alias in zip(pair, value_aliases)
                ),
            ),
        )
        for name, pair in column_pairs.items()
    ]
    exploded_df = df.select(
        *id_columns, F.explode(F.array(*diff_structs)).alias("difference")
    )
    return exploded_df.filter(F.isnotnull("difference")).select(
        *id_columns, "difference.*"
    )


def checksum(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum that is independent of row order but sensitive to duplicates.

    It allows comparing two tables without a shuffle, with a collision probability of 1 in 2^64.
    """
    # xxhash64 skips nulls, so add a null flag per column to detect a value swapped with a null.
    hash_inputs = [expr for name in columns for expr in (F.isnull(name), F.col(name))]
    return F.coalesce(F.sum(F.xxhash64(*hash_inputs).cast("decimal(38,0)")), F.lit(0))


def compute_block_checksums(df: DataFrame, key: str, block_bits: int) -> DataFrame:
    """Return the ``row_count`` and ``checksum`` per block of ``2 ** block_bits`` consecutive keys.

    If the table is stored in key order, it is reduced to one row per block before the shuffle.
    """
    block_start = F.shiftleft(F.shiftright(key, block_bits), block_bits).alias(
        "block_start"
    )
    return df.groupBy(block_start).agg(
        F.count("*").alias("row_count"), checksum(df.columns).alias("checksum")
    )


def compare_blocks(source_blocks: DataFrame, target_blocks: DataFrame) -> DataFrame:
    """Return each block's counts and outcome: ``equal``, ``different``, ``source_only`` or ``target_only``."""
    source = source_blocks.toDF("block_start", "source_count", "source_checksum")
    target = target_blocks.toDF("block_start", "target_count", "target_checksum")
    outcome = (
        F.when(F.isnull("target_count"), "source_only")
        .when(F.isnull("source_count"), "target_only")
        .when(F.col("source_checksum") == F.col("target_checksum"), "equal")
        .otherwise("different")
    )
    counts = (
        F.zeroifnull(name).alias(name) for name in ("source_count", "target_count")
    )
    joined_df = source.join(target, "block_start", "full")
    return joined_df.select("block_start", *counts, outcome.alias("outcome"))

"""Partition by row count and handle skew, so that task memory doesn't grow with the table.

Spark sizes partitions by compressed bytes. IDs compress so well that a typical partition holds
millions of them, and a hash table of those IDs takes many times as much memory.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.operators.joins import hide_partitioning, lookup
from tableferry.sources.sizes import is_broadcastable

ROWS_PER_TASK = 500_000
_NUM_BUCKETS = 1024


def aggregate_skew_aware(
    df: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Aggregate by mostly unique keys, in partitions of about ``ROWS_PER_TASK`` rows.

    Map-side aggregation of such rows would fill a hash table without shrinking the shuffle, so it
    is used only for hot keys. Detecting them triggers one eager scan of the key columns.
    """
    if is_broadcastable(df):
        return df.groupBy(*keys).agg(*aggs)
    row_count, hot_buckets = _measure_skew(df, keys)
    is_hot = _hash_bucket(keys).isin(list(hot_buckets))
    unskewed_df = (
        repartition_by_row_count(df.filter(~is_hot), keys, row_count)
        .groupBy(*keys)
        .agg(*aggs)
    )
    if not hot_buckets:
        return unskewed_df
    return unskewed_df.union(
        hide_partitioning(df.filter(is_hot).groupBy(*keys).agg(*aggs), keys)
    )


def join_skew_aware(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Join to a lookup table with few rows per key. The join key types must match.

    Hot keys are salted into groups of about ``ROWS_PER_TASK`` rows, and the matching lookup rows
    are replicated for each salt. Detecting hot keys triggers one eager scan of the join key.
    """
    hot_buckets = {} if is_broadcastable(df) else _measure_skew(df, [join_key])[1]
    if not hot_buckets:
        return lookup(df, lookup_df, [join_key])
    salt_counts = [ceil(size / ROWS_PER_TASK) for size in hot_buckets.values()]
    salts_per_bucket = F.map_from_arrays(F.lit(list(hot_buckets)), F.lit(salt_counts))
    num_salts = F.coalesce(
        F.try_element_at(salts_per_bucket, _hash_bucket([join_key]).cast("int")),
        F.lit(1),
    )
    salted_df = df.withColumn("_slice", F.pmod(F.hash(*df.columns), num_salts))
    replicated_df = lookup_df.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup(salted_df, replicated_df, [join_key, "_slice"]).drop("_slice")


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Repartition about ``count`` unskewed rows by key, using all cores unless the input is small."""
    if count <= ROWS_PER_TASK:
        return df.repartition(*keys)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(ceil(count / ROWS_PER_TASK), parallelism), *keys)


def _measure_skew(df: DataFrame, keys: Sequence[str]) -> tuple[int, dict[int, int]]:
    """Return the total row count and the row count of each heavily skewed hash bucket."""
    bucket_sizes = dict(df.groupBy(_hash_bucket(keys)).count().collect())
    row_count = sum(bucket_sizes.values())
    threshold = ROWS_PER_TASK + 2 * row_count / _NUM_BUCKETS
    return row_count, {
        bucket: size for bucket, size in bucket_sizes.items() if size > threshold
    }


def _hash_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS))

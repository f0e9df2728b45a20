"""Order-dependent operations on groups that may be too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tableferry.operators.bitsets import WORD_BITS, bit_mask, word_index
from tableferry.sources.workspace import materialize

# Groups below this fraction of the rows are never split, regardless of the partition count.
_MIN_SPLIT_FRACTION = 1e-4

_RANKING_SALTS = 64


def top_n_per_group(
    df: DataFrame, group: str, key: str, order: Column, n: int, rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked from 1 in ``rank_column``. Nulls form one group.

    Ties are broken by the unique ``key``. Rows are ranked within salted partitions first, so only
    each partition's top rows reach the group's final task. For ``n`` up to 1,000, Spark also
    applies the limit before each shuffle.
    """
    salt = F.pmod(F.xxhash64(key), F.lit(_RANKING_SALTS))
    for partition_columns in ([group, salt], [group]):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(order, key)
        )
        df = df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)
    return df


def sample_per_group(
    df: DataFrame, group: str, key: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows per group and add the group's row count as ``stratum_size``.

    Sampling uses a seeded hash of the unique ``key``, so it is independent of partitioning.
    """
    sample_df = top_n_per_group(
        df, group, key, F.xxhash64(F.lit(seed), key), sample_size, "_draw"
    )
    sizes_df = df.groupBy(F.col(group).alias("_stratum")).agg(
        F.count("*").alias("stratum_size")
    )
    return sample_df.join(sizes_df, F.col(group).eqNullSafe(F.col("_stratum"))).drop(
        "_draw", "_stratum"
    )


def add_running_aggregates(
    df: DataFrame,
    order: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    group: str | None = None,
) -> DataFrame:
    """Add running sums (initially 0) and maxima (initially null) over each group's preceding rows.

    A plain window sorts each group in a single task. To avoid this, large groups (or the whole
    table if there is no ``group``) are range-partitioned. Each partition is aggregated separately,
    then combined with the aggregates of preceding partitions from a small offsets table.
    """
    keys, sums, maxima = [group] if group else [], sums or {}, maxima or {}
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    df = df.withColumns({**sums, **maxima})

    def aggregate_preceding(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return input_df.withColumns(
            {
                name: func(name).over(preceding_window)
                for name, func in agg_funcs.items()
            }
        )

    flagged_df = (
        _mark_large_groups(df, group) if group else df.withColumn("_large", F.lit(True))
    )
    # Range boundaries are resampled on every action, so materialize to keep partition IDs stable.
    partitioned_df = materialize(
        flagged_df.filter("_large")
        .repartitionByRange(*keys, *order)
        .withColumn("_slice", F.spark_partition_id())
    )
    partition_aggs_df = partitioned_df.groupBy(*keys, "_slice").agg(
        *(func(name).alias(name) for name, func in agg_funcs.items())
    )
    offsets_df = aggregate_preceding(
        partition_aggs_df, Window.partitionBy(*keys).orderBy("_slice")
    ).select(
        F.struct(*keys, "_slice").alias("_piece"),
        F.struct(*agg_funcs).alias("_carried"),
    )

    union_df = partitioned_df.unionByName(
        flagged_df.filter("NOT _large").withColumn("_slice", F.lit(-1))
    )
    union_df = union_df.withColumn("_piece", F.struct(*keys, "_slice"))
    running_df = aggregate_preceding(
        union_df, Window.partitionBy("_piece").orderBy(*order)
    )
    final_exprs = {
        name: F.zeroifnull(name) + F.zeroifnull(f"_carried.{name}") for name in sums
    }
    final_exprs |= {name: F.greatest(name, f"_carried.{name}") for name in maxima}
    return (
        running_df.join(offsets_df, "_piece", "left")
        .withColumns(final_exprs)
        .select(df.columns)
    )


def _mark_large_groups(df: DataFrame, group: str) -> DataFrame:
    """Add a ``_large`` flag for groups that are null or fill at least half an average partition."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    threshold = df.count() * max(0.5 / num_partitions, _MIN_SPLIT_FRACTION)
    sizes_df = df.groupBy(group).agg(F.count("*").alias("_large"))
    # Safe to broadcast: at most 1 / _MIN_SPLIT_FRACTION groups can reach the threshold.
    large_groups_df = F.broadcast(
        materialize(sizes_df.filter(F.col("_large") >= threshold))
    )
    is_large = F.isnull(group) | F.isnotnull("_large")
    return df.join(large_groups_df, group, "left").withColumn("_large", is_large)


def find_missing_ranges(
    expected_df: DataFrame, actual_df: DataFrame, key: str
) -> DataFrame:
    """Collapse expected integer keys that are missing from ``actual_df`` into maximal ranges.

    Only a key found in both inputs ends a range, so missing keys are grouped by the number of
    matched keys preceding them. Returns ``first_<key>``, ``last_<key>`` and ``key_count``.
    """
    word = word_index(key).alias("word")
    mask = bit_mask(key)
    empty_mask = F.lit(0)
    union_df = expected_df.select(
        word, mask.alias("expected"), empty_mask.alias("present")
    ).union(actual_df.select(word, empty_mask, mask))
    bitsets_df = union_df.groupBy("word").agg(
        F.expr("bit_or(expected) & bit_or(present) AS found"),
        F.expr("bit_or(expected) & ~bit_or(present) AS absent"),
    )
    missing_key = F.col("word") * WORD_BITS + F.col("position")
    range_id = F.expr("found_before + bit_count(found & ~shiftleft(-1L, position))")
    return (
        add_running_aggregates(
            bitsets_df, ["word"], {"found_before": F.bit_count("found")}
        )
        .filter("absent != 0")
        .withColumn("position", F.explode(F.sequence(F.lit(0), F.lit(WORD_BITS - 1))))
        .filter("getbit(absent, position) = 1")
        .groupBy(range_id.alias("run"))
        .agg(
            F.min(missing_key).alias(f"first_{key}"),
            F.max(missing_key).alias(f"last_{key}"),
            F.count("*").alias("key_count"),
        )
        .drop("run")
    )

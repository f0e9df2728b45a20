"""Approximate queries using mergeable sketches, for when an exact result isn't worth a shuffle."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.operators.metrics import aggregate_per_column

# A key filter is a blocked Bloom filter (Putze, Sanders and Singler, 2007) stored one block per
# row. At these sizes it uses 2.5 bytes per key and has a false positive rate of 0.13%.
_KEYS_PER_BLOCK = 16
_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")


def estimate_distinct(
    df: DataFrame, columns: Sequence[str], precision: int = 14
) -> DataFrame:
    """Compute the exact ``value_count`` and a ``distinct_estimate`` per column in a single scan.

    The HyperLogLog estimate has a relative standard error of about ``2 ** (-precision / 2)``.
    """

    def build_aggregations(name: str) -> dict[str, Column]:
        # Hash the values first, because the sketch ignores empty strings.
        hashed = F.when(F.isnotnull(name), F.xxhash64(name))
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(hashed, precision))
        return {
            "value_count": F.count(name),
            "distinct_estimate": F.least(estimate, F.count(name)),
        }

    return aggregate_per_column(df, columns, build_aggregations)


def estimate_percentiles(
    df: DataFrame, column: str, ranks: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Return the approximate value at each ``percentile_rank``, with the exact ``value_count``.

    The rank error is at most about ``value_count / accuracy`` rows.
    """
    fractions = [rank / 100 for rank in ranks]
    summary_df = df.agg(
        F.lit(list(ranks)).alias("percentile_rank"),
        F.count(column).alias("value_count"),
        F.percentile_approx(column, fractions, accuracy).alias(column),
    )
    exploded_df = summary_df.select(
        F.posexplode("percentile_rank").alias("position", "percentile_rank"),
        "value_count",
        column,
    )
    return exploded_df.select(
        "percentile_rank", "value_count", F.get(column, "position").alias(column)
    )


def estimate_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return values, including null, whose count ``estimate`` reaches ``min_share`` of all rows.

    Each task keeps a fixed-size frequent-items sketch, which avoids shuffling by value. The
    estimation error is less than a tenth of the threshold.
    """
    top_k = math.ceil(1.2 / min_share)
    max_items_tracked = math.ceil(40 / min_share)
    summary_df = df.agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k(`{column}`, {top_k}, {max_items_tracked})").alias("top"),
    )
    return (
        summary_df.select("rows", F.inline("top"))
        .filter(F.col("count") >= F.col("rows") * min_share)
        .select(F.col("item").alias(column), F.col("count").alias("estimate"))
    )


def build_key_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a compact, self-contained Bloom filter of a table's keys.

    The filter is a DataFrame, built and probed through shuffles, so it never has to fit in memory.
    """
    block_count = max(math.ceil(df.count() / _KEYS_PER_BLOCK), 1)
    by_block = df.groupBy(_block_index(key, block_count).alias("block"))
    blocks_df = by_block.agg(
        *(F.bit_or(mask).alias(word) for word, mask in _bits(key).items())
    )
    return blocks_df.withColumn("block_count", F.lit(block_count).cast("bigint"))


def find_keys_not_in_filter(df: DataFrame, key: str, filter_df: DataFrame) -> DataFrame:
    """Return distinct keys definitely absent from the filter; false positives may hide a few."""
    metadata = filter_df.select("block_count").first()
    keys_df = df.select(key).dropna()
    if metadata is None:
        return keys_df.distinct()
    matches = (
        F.col(word).bitwiseAND(mask).eqNullSafe(mask)
        for word, mask in _bits(key).items()
    )
    probed_df = keys_df.join(
        filter_df, _block_index(key, metadata.block_count) == F.col("block"), "left"
    )
    return probed_df.filter(~reduce(operator.and_, matches)).select(key).distinct()


def _block_index(key: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(block_count))


def _bits(key: str) -> dict[str, Column]:
    """Return a key's two-bit mask for each word of its block, from 6-bit slices of a second hash."""
    bit_sql = f"shiftleft(1L, int(shiftright(xxhash64(1, `{key}`), {{}}) & 63))".format
    return {
        word: F.expr(f"{bit_sql(12 * i)} | {bit_sql(12 * i + 6)}")
        for i, word in enumerate(_WORD_COLUMNS)
    }

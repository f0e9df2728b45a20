"""Deterministic fold assignment and bounded stratified sampling of labelled rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 52


def fold(key: Column | str, n_folds: int) -> Column:
    """Assign a row to a fold using the CRC-32 of its key as a string, modulo ``n_folds``."""
    return F.crc32(F.concat_ws("", key).cast("binary")) % n_folds


def sample_per_label(examples: DataFrame, column: str, size: int) -> DataFrame:
    """Sample at most ``size`` distinct values of ``column`` per ``label``, excluding nulls.

    Sampling is based on a hash of the value, so it is independent of partitioning and duplicates
    count once. Rows are prefiltered map-side, so only about ``size`` per label are shuffled.
    """
    examples = examples.select("label", column).dropna()
    hashed = examples.withColumn("draw", F.pmod(F.xxhash64(column), F.lit(_HASH_RANGE)))
    counts = hashed.groupBy("label").agg(F.approx_count_distinct("draw")).collect()
    if not counts:
        return examples.limit(0)
    cutoffs = F.map_from_arrays(
        F.lit([label for label, _ in counts]),
        F.lit(
            [_HASH_RANGE * (1.25 * size + 50) / max(count, 1) for _, count in counts]
        ),
    )
    candidates = hashed.filter(F.col("draw") < cutoffs[F.col("label")]).distinct()
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    return (
        candidates.withColumn("place", rank)
        .filter(F.col("place") <= size)
        .select("label", column)
    )

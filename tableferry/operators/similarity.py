"""An exact similarity join for strings within an edit distance of one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.sources.workspace import materialize


def find_pairs_within_one_edit(
    df: DataFrame, key: str, text_column: str, same: Sequence[str], tile_size: int = 500
) -> DataFrame:
    """Find all row pairs that match on the blocking columns ``same`` and are within one edit.

    Returns ``<key>_a`` (the lower key), ``<key>_b`` and the ``edit_distance`` of ``text_column``.
    Rows with a null text or blocking column are excluded. Blocks are never cross joined, so cost
    scales with the input and the matches rather than quadratically with block size. Rows with the
    same spelling are salted into tiles of about ``tile_size`` rows, which distributes even a very
    common spelling across many tasks.
    """
    records_df = df.dropna(subset=[text_column, *same]).select(
        F.col(key).alias("id"),
        F.struct(*same).alias("block"),
        F.col(text_column).alias("text"),
    )
    spellings_df = materialize(
        records_df.groupBy("block", "text").agg(
            F.min("id").alias("spelling"),
            F.count("*").alias("copies"),
            F.ceil(F.count("*") / tile_size).alias("tiles"),
        )
    )
    salted_df = records_df.join(spellings_df, ["block", "text"]).select(
        "spelling", F.pmod(F.xxhash64("id"), "tiles").alias("tile"), "id"
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_pairs_df = (
        _match_spellings(spellings_df)
        .withColumn("tile_a", F.explode(F.sequence(F.lit(0), F.col("tiles_a") - 1)))
        .withColumn("tile_b", F.explode(F.sequence(F.lit(0), F.col("tiles_b") - 1)))
    )
    return (
        tile_pairs_df.join(_suffix_columns(salted_df, "a"), ["spelling_a", "tile_a"])
        # The output can be far larger than the input, so AQE must not coalesce these partitions.
        .repartition(num_partitions, "spelling_b", "tile_b")
        .join(_suffix_columns(salted_df, "b"), ["spelling_b", "tile_b"])
        .filter((F.col("edit_distance") > 0) | (F.col("id_a") < F.col("id_b")))
        .select(
            F.least("id_a", "id_b").alias(f"{key}_a"),
            F.greatest("id_a", "id_b").alias(f"{key}_b"),
            "edit_distance",
        )
    )


def _match_spellings(spellings_df: DataFrame) -> DataFrame:
    """Return pairs of spellings one edit apart, plus a self-pair for each duplicated spelling."""
    variants_df = _generate_deletion_variants(spellings_df)
    # Spark's size estimate ignores the explode, so force a sort-merge join to avoid a broadcast.
    candidates_df = (
        variants_df.withColumnRenamed("spelling", "spelling_a")
        .join(
            variants_df.withColumnRenamed("spelling", "spelling_b").hint("merge"),
            "variant",
        )
        .filter(F.col("spelling_a") < F.col("spelling_b"))
        .select("spelling_a", "spelling_b")
        .distinct()
    )
    self_pairs_df = spellings_df.filter(F.col("copies") > 1).select(
        "spelling", "spelling"
    )
    return (
        candidates_df.union(self_pairs_df)
        .join(_suffix_columns(spellings_df, "a"), "spelling_a")
        .join(_suffix_columns(spellings_df, "b"), "spelling_b")
        .withColumn("edit_distance", F.levenshtein("text_a", "text_b", 1))
        .filter((F.col("block_a") == F.col("block_b")) & (F.col("edit_distance") >= 0))
    )


def _generate_deletion_variants(spellings_df: DataFrame) -> DataFrame:
    """Hash each string and all of its single-character deletions (Bocek et al., 2007).

    Two strings one edit apart always share a variant, while other strings rarely do.
    """
    pos = F.col("gap")
    prefix = F.substr("text", F.lit(1), pos - 1)
    suffix = F.substr("text", pos + 1)
    # Any deletion in a run of identical characters gives the same variant, so only try the last.
    is_run_end = (pos == 0) | (
        F.substr("text", pos, F.lit(1)) != F.substring(suffix, 1, 1)
    )
    return (
        spellings_df.withColumn(
            "gap", F.explode(F.sequence(F.lit(0), F.length("text")))
        )
        .filter(is_run_end)
        .select(
            "spelling", F.xxhash64("block", F.concat(prefix, suffix)).alias("variant")
        )
    )


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))

"""Reconciliation checks for a remote target that cannot be joined to the source directly."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators.reconciliation import compute_block_checksums, compare_blocks
from tableferry.operators.sketches import build_key_filter, find_keys_not_in_filter
from tableferry.plans.mapping import cleanse
from tableferry.plans.retail import ORDERS
from tableferry.plans.validation.sides import (
    read_loaded_parents,
    filter_loadable_rows,
    read_source_and_target,
)
from tableferry.sources.workspace import materialize, new_output_path, write_reports


def approx_missing_orders(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Find source order IDs missing from the target, using only a Bloom filter of target IDs.

    The filter, about 2.5 bytes per ID, is written under ``<output_dir>/order_id_filter`` and is
    the only data that must be transferred between sites. Every reported ID is definitely missing,
    but roughly one in a thousand missing IDs goes unreported.
    """
    source_df, target_df = read_source_and_target(spark, data_dir, target_dir, ORDERS)
    output_path = new_output_path(spark, "order_id_filter", output_dir)
    filter_df = materialize(build_key_filter(target_df, "order_id"), output_path)
    return find_keys_not_in_filter(source_df, "order_id", filter_df)


def order_block_checksums(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    output_dir: str | None = None,
    block_bits: int = 6,
) -> DataFrame:
    """Compare the loadable source orders with the target, using one checksum per block of IDs.

    Orphans and duplicate IDs are excluded, so every block is ``equal`` after a correct migration
    and only mismatched blocks need a row-level comparison. Each side's checksums are written under
    ``<output_dir>/order_checksums`` and are the only data that must be transferred between sites.
    """
    source_df, target_df = read_source_and_target(spark, data_dir, target_dir, ORDERS)
    customers_df = read_loaded_parents(spark, target_dir or data_dir, ORDERS)
    expected_df = filter_loadable_rows(cleanse(source_df, ORDERS), customers_df, ORDERS)
    orders_by_side = {
        "source": expected_df,
        "target": target_df.select(expected_df.columns),
    }
    checksums = {
        side: compute_block_checksums(df, "order_id", block_bits)
        for side, df in orders_by_side.items()
    }
    reports = write_reports(
        spark, checksums, new_output_path(spark, "order_checksums", output_dir)
    )
    return compare_blocks(reports["source"], reports["target"])

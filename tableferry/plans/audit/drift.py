"""Detect drift between loaded values and the current source, since loads are insert-only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.operators.constraints import find_duplicate_keys
from tableferry.operators.disposition import LOAD
from tableferry.operators.joins import lookup, filter_by_keys
from tableferry.operators.merging import diff_versions, classify_versions
from tableferry.operators.reconciliation import find_value_mismatches
from tableferry.plans.mapping import cleanse, build_column_mapping
from tableferry.plans.retail import CUSTOMERS, ORDERS, Entity, union_per_entity
from tableferry.plans.validation.sides import (
    read_loaded_parents,
    read_source_and_target,
)
from tableferry.sources.table import scan_table
from tableferry.sources.workspace import materialize


def customer_value_drift(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Compare each loaded customer field by field with its cleansed source row."""
    return find_value_drift(
        *read_source_and_target(spark, data_dir, target_dir, CUSTOMERS), CUSTOMERS
    )


def order_value_drift(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Compare each loaded order field by field with its cleansed source row."""
    return find_value_drift(
        *read_source_and_target(spark, data_dir, target_dir, ORDERS), ORDERS
    )


def refresh_change_log(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """List every target value that merging the refreshes would change, version by version.

    Rows that the merge would reject are ignored. Each remaining version is cleansed and compared
    with the previously extracted one; the first is compared with the current target row. When run
    before a merge, this captures the history that the merge will overwrite.
    """
    target_dir = target_dir or data_dir

    def build_change_log(entity: Entity) -> DataFrame:
        refresh_df = scan_table(spark, data_dir, entity.refresh)
        parents_df = read_loaded_parents(spark, target_dir, entity)
        classified_df = classify_versions(
            refresh_df, entity.target, build_column_mapping(entity), parents_df
        )
        valid_df = classified_df.filter(F.col("disposition") == LOAD).select(
            refresh_df.columns
        )
        target_df = filter_by_keys(
            scan_table(spark, target_dir, entity.target), refresh_df, entity.key
        )
        versions_df = cleanse(valid_df, entity).unionByName(
            target_df, allowMissingColumns=True
        )
        return diff_versions(
            materialize(versions_df), entity.key, "extracted_at", entity.details
        ).withColumnRenamed(entity.key, "row_key")

    return union_per_entity(build_change_log)


def find_value_drift(
    source_df: DataFrame, target_df: DataFrame, entity: Entity
) -> DataFrame:
    """Find stale or corrupt values. Duplicate source keys have no expected value and are skipped."""
    diff_df = find_value_mismatches(
        cleanse(source_df, entity), target_df, entity.key, entity.details
    )
    return lookup(
        diff_df, find_duplicate_keys(source_df, entity.key), [entity.key], "left_anti"
    )

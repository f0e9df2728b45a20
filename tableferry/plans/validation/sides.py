"""Helpers that read and filter the source and target data for reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators.constraints import get_unique_key_rows
from tableferry.operators.joins import rows_with_parent
from tableferry.plans.retail import CUSTOMERS, Entity
from tableferry.sources.table import scan_table


def read_source_and_target(
    spark: SparkSession, data_dir: str, target_dir: str | None, entity: Entity
) -> tuple[DataFrame, DataFrame]:
    """Read an entity's source and target tables. ``target_dir`` falls back to ``data_dir``."""
    source = scan_table(spark, data_dir, entity.source)
    return source, scan_table(spark, target_dir or data_dir, entity.target)


def read_loaded_parents(
    spark: SparkSession, target_dir: str, entity: Entity
) -> DataFrame | None:
    """Read the entity's parent target table, or return None if it has no foreign key."""
    return (
        scan_table(spark, target_dir, CUSTOMERS.target)
        if entity.target.parent_key
        else None
    )


def filter_loadable_rows(
    source: DataFrame, parents: DataFrame | None, entity: Entity
) -> DataFrame:
    """Filter out expected rejects: orphans and rows with a null or duplicate key."""
    if parents is not None:
        source = rows_with_parent(source, parents, entity.target.parent_key, pack=True)
    return get_unique_key_rows(source.dropna(subset=entity.key), entity.key)

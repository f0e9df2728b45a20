"""Repair the targets after a failed validation, without a full reload."""

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators.repairing import repair
from tableferry.plans.retail import Entity, union_per_entity
from tableferry.plans.validation.verdicts import write_reconciliation_summary
from tableferry.plans.warehouse import Warehouse
from tableferry.sources.table import scan_table


def repair_targets(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    load_date: datetime | None = None,
) -> DataFrame:
    """Insert missing rows, update stale rows, remove rows deleted from the source, and validate.

    Customers are repaired first to preserve referential integrity. Previous row versions go to
    ``<target>_archive``, unusable source rows to ``unusable_<entity>``, and the reconciliation
    summary under ``verdict``. Returns each changed row with its ``action`` and ``changed_columns``.
    """
    warehouse = Warehouse.open(spark, data_dir, target_dir)
    load_date = load_date or datetime.now(timezone.utc)

    def repair_entity(entity: Entity) -> DataFrame:
        config = replace(
            warehouse.route(entity), rejects=warehouse.table(entity.unusable)
        )
        changes_df = repair(
            scan_table(spark, data_dir, entity.source), config, load_date
        )
        return changes_df.withColumnRenamed(entity.key, "row_key")

    changes_df = union_per_entity(repair_entity)
    write_reconciliation_summary(spark, data_dir, warehouse.folder, warehouse.folder)
    return changes_df

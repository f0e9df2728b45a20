"""The warehouse of reporting tables that loads and merges write to."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators.loading import LoadConfig
from tableferry.operators.merging import get_merged_versions_table
from tableferry.operators.refreshes import get_refresh_log
from tableferry.plans.mapping import Rule, build_column_mapping
from tableferry.plans.retail import CUSTOMERS, ENTITIES, Entity
from tableferry.session import run_concurrently
from tableferry.sources.catalog import CatalogTable, parse_namespace
from tableferry.sources.spec import TableSpec
from tableferry.sources.table import (
    Table,
    create_table,
    open_table,
    scan_table,
    table_exists,
)
from tableferry.sources.workspace import new_output_path


@dataclass(frozen=True)
class Warehouse:
    """The reporting tables and their associated reject and log tables.

    ``folder`` may be ``catalog:<namespace>`` for full loads. Jobs that must publish several
    tables in a safe order, such as refreshes, merges and streams, require a directory.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        target_dir: str | None = None,
        entities: Sequence[Entity] = ENTITIES,
        allow_catalog: bool = False,
    ) -> Warehouse:
        """Open ``target_dir``, seeding missing targets from ``data_dir`` or creating them empty."""
        if parse_namespace(target_dir) and not allow_catalog:
            raise ValueError(
                f"this job needs its targets in a folder, not in {target_dir}"
            )
        warehouse = cls(spark, target_dir or new_output_path(spark, "warehouse"))

        def read_seed_data(spec: TableSpec) -> DataFrame:
            has_seed_data = table_exists(spark, data_dir, spec)
            return (
                scan_table(spark, data_dir, spec)
                if has_seed_data
                else spec.frame(spark)
            )

        tables = (warehouse.table(entity.target) for entity in entities)
        missing_tables = [table for table in tables if not table.exists()]
        run_concurrently(
            spark,
            *(
                partial(table.replace, read_seed_data(table.spec))
                for table in missing_tables
            ),
        )
        return warehouse

    @classmethod
    def create_empty(
        cls, spark: SparkSession, target_dir: str | None = None
    ) -> Warehouse:
        """Create or replace both targets as empty tables, resetting their rejects and metadata."""
        warehouse = cls(spark, target_dir or new_output_path(spark, "warehouse"))
        specs = [entity.target for entity in ENTITIES]
        for entity in ENTITIES:
            target = warehouse.table(entity.target)
            auxiliary_tables = (
                warehouse.table(entity.rejects),
                get_refresh_log(target),
                get_merged_versions_table(target),
            )
            specs += [table.spec for table in auxiliary_tables if table.exists()]
        create_or_replace = partial(create_table, spark, warehouse.folder, replace=True)
        run_concurrently(spark, *(partial(create_or_replace, spec) for spec in specs))
        return warehouse

    @property
    def reports_dir(self) -> str | None:
        """The report location: ``folder``, or None (the shared directory) for a catalog."""
        return None if parse_namespace(self.folder) else self.folder

    def table(self, spec: TableSpec) -> Table | CatalogTable:
        """Open the warehouse table defined by ``spec``."""
        return open_table(self.spark, self.folder, spec)

    def route(self, entity: Entity, **overrides: Rule) -> LoadConfig:
        """Build an entity's load configuration, applying any cleansing rule overrides."""
        return LoadConfig(
            target=self.table(entity.target),
            mapping=build_column_mapping(entity, **overrides),
            rejects=self.table(entity.rejects),
            parents=self.table(CUSTOMERS.target) if entity.target.parent_key else None,
        )

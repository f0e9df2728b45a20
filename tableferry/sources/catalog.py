"""Spark catalog tables used as load targets."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tableferry.sources.spec import TableSpec
from tableferry.sources.workspace import new_output_path, scratch_folder

CATALOG_PREFIX = "catalog:"


def parse_namespace(location: str | os.PathLike | None) -> str | None:
    """Return the namespace from ``catalog:<namespace>``, or None for a file system path."""
    return (
        str(location).removeprefix(CATALOG_PREFIX)
        if str(location).startswith(CATALOG_PREFIX)
        else None
    )


def create_namespace(spark: SparkSession, prefix: str) -> str:
    """Create a unique namespace for a dry run, stored in the shared directory."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    location = new_output_path(spark, prefix).replace("'", "\\'")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


@dataclass(frozen=True)
class CatalogTable:
    """A catalog table with exactly the columns in ``spec``, created on first write.

    Appends use a plain ``INSERT``, so atomicity depends on the table format. After a partial
    write, rerunning the load inserts the remaining rows.
    """

    spark: SparkSession
    namespace: str
    spec: TableSpec

    @property
    def folder(self) -> str:
        """The ``catalog:<namespace>`` location to pass to jobs."""
        return CATALOG_PREFIX + self.namespace

    def as_sql(self) -> str:
        """Return the qualified table name for use in SQL."""
        return f"{self.namespace}.{self.spec.name}"

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.as_sql())

    def beside(self, spec: TableSpec) -> CatalogTable:
        """Return the table for ``spec`` in the same namespace."""
        return CatalogTable(self.spark, self.namespace, spec)

    def read(self) -> DataFrame:
        """Read the table with its declared schema."""
        return self.spec.conform(
            self.spark.table(self.as_sql()).select(self.spec.columns)
        )

    def read_written_by(self, job_type: str) -> DataFrame:
        """Return all rows, since catalog tables don't track which job wrote them."""
        return self.read()

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Insert rows, matching columns by name. The batch name is not stored."""
        if not self.exists():
            return self.replace(df)
        columns = self.spark.table(self.as_sql()).columns
        self.spec.conform(df).select(columns).write.insertInto(self.as_sql())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, using a new directory under the namespace location."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.namespace}")
        namespace_uri = self.spark.catalog.getDatabase(self.namespace).locationUri
        path = new_output_path(self.spark, self.spec.name, namespace_uri)
        self.spec.conform(df).write.saveAsTable(
            self.as_sql(), mode="overwrite", path=path
        )

    @contextmanager
    def draft(self) -> Iterator[StagedCatalogWrite]:
        """Open a staged write in the shared directory. The staged files are deleted on exit."""
        with scratch_folder(self.spark) as staging_dir:
            yield StagedCatalogWrite(self, f"{staging_dir}/rows")


@dataclass(frozen=True)
class StagedCatalogWrite:
    """Rows staged for validation before they are inserted into a catalog table."""

    table: CatalogTable
    path: str

    def write(self, df: DataFrame, batch: str) -> None:
        """Write ``df`` to the staging path."""
        self.table.spec.conform(df).write.parquet(self.path)

    def scan(self) -> DataFrame:
        """Read the staged rows."""
        return self.table.spark.read.schema(self.table.spec.schema).parquet(self.path)

    def publish(self, batch: str) -> None:
        """Insert the staged rows into the table."""
        self.table.append(self.scan(), batch)

"""Parquet tables with atomic writes.

A table is a standard partitioned directory, ``<name>/generation=<n>/batch=<name>/*.parquet``.
Every write goes to a hidden staging directory and is then renamed into place, so an interrupted
job leaves no partial data. An append adds a batch to the latest generation. An overwrite starts
the next generation and deletes nothing, so running queries keep their snapshot.

Like Spark's streaming checkpoints, this requires a file system with atomic directory renames and
a single writer per table at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.sources import folders
from tableferry.sources.catalog import CatalogTable, parse_namespace
from tableferry.sources.spec import Field, TableSpec

BATCH_COLUMN = "batch"
_GENERATION = "generation"
_BASE_BATCH = "base"


@dataclass(frozen=True)
class Table:
    """A Parquet table defined by ``spec``, stored under ``folder`` and created on first write."""

    spark: SparkSession
    folder: str
    spec: TableSpec

    def __post_init__(self) -> None:
        if parse_namespace(self.folder):
            raise ValueError(
                f"this job keeps {self.spec.name} in a folder, not in {self.folder}"
            )

    @property
    def path(self) -> str:
        """The table's root directory, which contains all generations."""
        return f"{self.folder}/{self.spec.name}"

    @property
    def generation(self) -> int:
        """The generation number that appends write to, incremented by each overwrite."""
        return max(self._generation(), 1)

    @property
    def current_path(self) -> str:
        """The directory of the latest generation, which any Parquet reader can open."""
        return f"{self.path}/{_GENERATION}={self.generation}"

    @property
    def next_path(self) -> str:
        """The directory that the next overwrite will use."""
        return f"{self.path}/{_GENERATION}={self._generation() + 1}"

    def exists(self) -> bool:
        """Return whether any generation has been published, even an empty one."""
        return self._generation() > 0

    def superseded_paths(self, keep: int = 1) -> list[str]:
        """List the paths of all but the latest ``keep`` generations, for retention cleanup."""
        generations = sorted(
            map(int, folders.list_partition_values(self.spark, self.path, _GENERATION))
        )
        return [
            f"{self.path}/{_GENERATION}={generation}"
            for generation in generations[: -max(keep, 1)]
        ]

    def beside(self, spec: TableSpec) -> Table:
        """Return the table for ``spec`` in the same directory."""
        return Table(self.spark, self.folder, spec)

    def batches(self) -> list[str]:
        """List the published batch names."""
        return folders.list_partition_values(
            self.spark, self.current_path, BATCH_COLUMN
        )

    def scan(self) -> DataFrame:
        """Read a snapshot of the table, including the ``batch`` partition column."""
        spec_with_batch = self.spec.extended(Field(BATCH_COLUMN))
        if not self.exists():
            return spec_with_batch.frame(self.spark)
        return self.spark.read.schema(spec_with_batch.schema).parquet(self.current_path)

    def read(self, batch: str | None = None) -> DataFrame:
        """Read a snapshot of the table or of one batch. Later writes are not visible in it."""
        df = self.scan()
        return (df if batch is None else df.filter(F.col(BATCH_COLUMN) == batch)).drop(
            BATCH_COLUMN
        )

    def read_written_by(self, job_type: str) -> DataFrame:
        """Read a snapshot of the batches whose names start with ``<job_type>-``."""
        return (
            self.scan()
            .filter(F.col(BATCH_COLUMN).startswith(f"{job_type}-"))
            .drop(BATCH_COLUMN)
        )

    def read_appended(self) -> DataFrame:
        """Read a snapshot of the rows appended since the last overwrite."""
        return self.scan().filter(F.col(BATCH_COLUMN) != _BASE_BATCH).drop(BATCH_COLUMN)

    def as_sql(self) -> str:
        """Return a subquery for views that resolves the latest generation at query time."""
        escaped_path = self.path.replace("`", "``")
        # List files instead of rows so that the latest generation is found even if it is empty.
        latest_generation_sql = (
            f"SELECT max({_GENERATION}) FROM binaryFile.`{escaped_path}`"
        )
        columns = ", ".join(f"`{name}`" for name in self.spec.columns)
        return f"(SELECT {columns} FROM parquet.`{escaped_path}` WHERE {_GENERATION} = ({latest_generation_sql}))"

    @contextmanager
    def draft(self) -> Iterator[StagedWrite]:
        """Open a staged write. Unpublished data is discarded on exit."""
        with folders.temporary_folder(
            self.spark, f"{self.path}/_drafts"
        ) as staging_dir:
            yield StagedWrite(self, f"{staging_dir}/rows")

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append ``df`` as one batch. Appending a named batch is idempotent."""
        if batch is not None and batch in self.batches():
            return
        batch = batch or folders.unique_name()
        with self.draft() as staged_write:
            staged_write.write(df, batch)
            staged_write.publish(batch)

    def replace(self, df: DataFrame, batch: str = _BASE_BATCH) -> None:
        """Overwrite the table with ``df``, which may be derived from its current contents."""
        with self.draft() as staged_write:
            staged_write.write(df, batch)
            staged_write.publish_as_table()

    def _generation(self) -> int:
        generations = folders.list_partition_values(self.spark, self.path, _GENERATION)
        return max(map(int, generations), default=0)


@dataclass(frozen=True)
class StagedWrite:
    """Rows staged for validation before they are published to a table."""

    table: Table
    path: str

    def write(self, df: DataFrame, batch: str | Column = _BASE_BATCH) -> None:
        """Stage ``df`` as one named batch, or partition it into batches by a column expression."""
        spec = self.table.spec
        if isinstance(batch, str):
            spec.conform(df).write.parquet(f"{self.path}/{BATCH_COLUMN}={batch}")
        else:
            batched_df = spec.extended(Field(BATCH_COLUMN)).conform(
                df.withColumn(BATCH_COLUMN, batch)
            )
            batched_df.write.partitionBy(BATCH_COLUMN).parquet(self.path)

    def batches(self) -> list[str]:
        """List the staged batch names."""
        return folders.list_partition_values(self.table.spark, self.path, BATCH_COLUMN)

    def scan(self) -> DataFrame:
        """Read the staged rows, including the ``batch`` partition column."""
        schema = self.table.spec.extended(Field(BATCH_COLUMN)).schema
        return self.table.spark.read.schema(schema).parquet(self.path)

    def publish(self, batch: str) -> None:
        """Publish a batch to the table. Do nothing if it is not staged or is already published."""
        spark = self.table.spark
        staged_path = f"{self.path}/{BATCH_COLUMN}={batch}"
        published_path = f"{self.table.current_path}/{BATCH_COLUMN}={batch}"
        if folders.exists(spark, staged_path) and not folders.exists(
            spark, published_path
        ):
            folders.publish_folder(spark, staged_path, published_path)

    def publish_as_table(self) -> None:
        """Publish all staged data as the table's next generation."""
        folders.publish_folder(self.table.spark, self.path, self.table.next_path)


def open_table(
    spark: SparkSession, location: str, spec: TableSpec
) -> Table | CatalogTable:
    """Open a table in a directory, or in the Spark catalog for ``catalog:<namespace>``."""
    namespace = parse_namespace(location)
    return (
        CatalogTable(spark, namespace, spec)
        if namespace
        else Table(spark, location, spec)
    )


def create_table(
    spark: SparkSession, location: str, spec: TableSpec, replace: bool = False
) -> Table | CatalogTable:
    """Create an empty table from ``spec``. An existing table is kept unless ``replace`` is set."""
    table = open_table(spark, location, spec)
    if replace or not table.exists():
        table.replace(spec.frame(spark))
    return table


def table_exists(
    spark: SparkSession, location: str | os.PathLike, spec: TableSpec
) -> bool:
    """Return whether ``scan_table`` would find the table."""
    parquet_path = _plain_parquet_path(spark, os.fspath(location), spec)
    return (
        folders.exists(spark, parquet_path)
        if parquet_path
        else open_table(spark, location, spec).exists()
    )


def scan_table(
    spark: SparkSession, location: str | os.PathLike, spec: TableSpec
) -> DataFrame:
    """Read a table with its declared schema, without schema inference.

    For a directory, read the versioned ``Table`` if one exists, and otherwise the plain Parquet
    file or directory ``<name>.parquet``. A ``catalog:<namespace>`` location reads from the Spark
    catalog, which supports any database or table format attached to it.
    """
    location = os.fspath(location)
    if parquet_path := _plain_parquet_path(spark, location, spec):
        return spark.read.schema(spec.schema).parquet(parquet_path)
    return open_table(spark, location, spec).read()


def table_as_sql(spark: SparkSession, location: str, spec: TableSpec) -> str:
    """Return a SQL relation for views that yields the ``scan_table`` rows as of query time."""
    if not parse_namespace(location):
        location = folders.qualify_path(spark, location)
    if parquet_path := _plain_parquet_path(spark, location, spec):
        return f"parquet.`{parquet_path.replace('`', '``')}`"
    return open_table(spark, location, spec).as_sql()


def _plain_parquet_path(
    spark: SparkSession, location: str, spec: TableSpec
) -> str | None:
    """Return the plain Parquet path, or None for a catalog location or an existing ``Table``."""
    if parse_namespace(location) or Table(spark, location, spec).exists():
        return None
    return f"{location}/{spec.name}.parquet"

"""Append-only changelog tables maintained by streaming jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.sources.spec import Field, TableSpec
from tableferry.sources.table import Table
from tableferry.sources.workspace import staged

EPOCH_COLUMN = "epoch"

# Epoch assigned to a table's initial rows; Spark numbers micro-batches from 0.
INITIAL_EPOCH = -1

# Compact the history after this many micro-batches so that reads don't keep getting slower.
COMPACT_AFTER = 16


@dataclass(frozen=True)
class Changelog:
    """A table of rows tagged with the epoch of the micro-batch that wrote them.

    The current row for a key is the one with the highest ``rank``, a SQL expression that defaults
    to the epoch. Files are sorted by the keys, so filtering on the first key skips most files.
    """

    spark: SparkSession
    folder: str
    spec: TableSpec
    keys: tuple[str, ...]
    rank: str = EPOCH_COLUMN

    @property
    def table(self) -> Table:
        """The underlying table that stores all changelog entries."""
        return Table(
            self.spark, self.folder, self.spec.extended(Field(EPOCH_COLUMN, "bigint"))
        )

    def append(self, changes: DataFrame, epoch: int) -> None:
        """Append a micro-batch's changes. Retrying the same epoch is a no-op."""
        table = self.table
        batch_name = f"{EPOCH_COLUMN}_{epoch}"
        entries = changes.withColumn(EPOCH_COLUMN, F.lit(epoch))
        existing_batches = table.batches()
        if batch_name in existing_batches or len(existing_batches) < COMPACT_AFTER:
            table.append(entries.sortWithinPartitions(*self.keys), batch_name)
        else:
            compacted = self._fold(table.read()).unionByName(
                table.spec.conform(entries)
            )
            table.replace(compacted.orderBy(*self.keys), batch_name)

    def entries(self) -> DataFrame:
        """Return the last micro-batch and earlier rows that may be current, with their ``epoch``."""
        return self.table.read()

    def current(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key, optionally limited to the keys in ``among``."""
        entries = self.entries()
        if among is not None:
            entries = entries.join(among, list(self.keys), "left_semi")
        return self._fold(entries).select(self.spec.columns)

    def add(self, increments: DataFrame, epoch: int) -> None:
        """Add ``increments`` to the current values of their keys and append the updated totals."""
        sums = [
            F.sum(name).alias(name)
            for name in self.spec.columns
            if name not in self.keys
        ]
        with staged(increments) as staged_increments:
            combined = self.current(among=staged_increments).unionByName(
                staged_increments
            )
            self.append(combined.groupBy(*self.keys).agg(*sums), epoch)

    def _fold(self, entries: DataFrame) -> DataFrame:
        value_columns = (name for name in entries.columns if name not in self.keys)
        agg_exprs = (
            F.expr(f"max_by(`{name}`, {self.rank}) AS `{name}`")
            for name in value_columns
        )
        return entries.groupBy(*self.keys).agg(*agg_exprs)

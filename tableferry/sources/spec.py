"""Table schema and constraint definitions."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    """A column definition: name, SQL type, maximum string length and NOT NULL constraint."""

    name: str
    type: str = "string"
    width: int | None = None
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table's name, columns, primary key and foreign key.

    Parquet does not enforce constraints, so loads validate rows before publishing them.
    ``parent_key`` is the foreign key and has the same name as the parent table's primary key.
    """

    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    parent_key: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [field.name for field in self.fields]

    @property
    def values(self) -> list[str]:
        """The columns that a merge compares: all but the key and ``load_date``."""
        return [name for name in self.columns if name not in (self.key, "load_date")]

    @property
    def schema(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def widths(self) -> dict[str, int]:
        """The maximum length of each string column that declares one."""
        return {field.name: field.width for field in self.fields if field.width}

    @property
    def required(self) -> list[str]:
        """The non-nullable columns, including the primary key."""
        return [
            field.name
            for field in self.fields
            if field.required or field.name == self.key
        ]

    def extended(self, *fields: Field, name: str | None = None) -> TableSpec:
        """Return a copy of this spec with ``fields`` appended and, optionally, a new name."""
        return replace(self, name=name or self.name, fields=self.fields + fields)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match this schema, filling missing columns with null."""
        quoted_columns = {name: f"`{name}`" for name in df.columns}
        return df.selectExpr(
            *(
                f"CAST({quoted_columns.get(field.name, 'NULL')} AS {field.type}) AS `{field.name}`"
                for field in self.fields
            )
        )

    def frame(
        self, spark: SparkSession, records: Sequence[Mapping[str, Any]] = ()
    ) -> DataFrame:
        """Build a small DataFrame (e.g. load counts) with this schema, without a Python worker."""
        records_json = json.dumps(list(records), default=str)
        parsed = F.from_json(
            F.lit(records_json), f"array<struct<{self.schema}>>", {"mode": "FAILFAST"}
        )
        return spark.range(1, numPartitions=1).select(F.inline(parsed))

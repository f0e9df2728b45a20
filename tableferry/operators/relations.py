"""Initial loads of related tables, with support for composite keys and multiple foreign keys."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.operators.disposition import ORPHAN, sorted_out
from tableferry.operators.joins import mark_matches
from tableferry.operators.loading import add_load_date
from tableferry.operators.metrics import combine_metrics, total
from tableferry.operators.profiling import count_rows
from tableferry.session import run_concurrently
from tableferry.sources.spec import Field, TableSpec
from tableferry.sources.table import open_table, scan_table


@dataclass(frozen=True)
class Relation:
    """A source table, its primary key columns, and the parent relation of each foreign key."""

    source: TableSpec
    key: tuple[str, ...]
    references: Mapping[str, Relation] = field(default_factory=dict)

    @property
    def target(self) -> TableSpec:
        """The target table spec: the source columns plus a load timestamp."""
        load_date_field = Field("load_date", "timestamp", required=True)
        return self.source.extended(load_date_field, name=f"loaded_{self.source.name}")

    @property
    def rejects(self) -> TableSpec:
        """The rejects table spec: adds the disposition and, for orphans, broken foreign keys."""
        reason_fields = Field("disposition"), Field(
            "broken_references", "array<string>"
        )
        return self.source.extended(*reason_fields, name=f"skipped_{self.source.name}")

    @property
    def depth(self) -> int:
        """The number of levels of parent tables that must be loaded first."""
        return max((parent.depth + 1 for parent in self.references.values()), default=0)


def load_relation(
    source: DataFrame, relation: Relation, location: str, load_date: datetime
) -> None:
    """Load rows unchanged into an empty target whose parent tables are already loaded.

    Checks apply in order. A row is rejected as ``null_key`` if any key column is null, as
    ``orphan`` if a foreign key is null or missing from the parent's target, and as
    ``duplicate_key`` if another remaining row has the same key.
    """
    spark = source.sparkSession
    df = source
    fk_violations = []
    for column, parent in relation.references.items():
        parent_keys_df = (
            scan_table(spark, location, parent.target).select(*parent.key).toDF(column)
        )
        df = mark_matches(df, parent_keys_df, column, f"has_{column}")
        fk_violations.append(F.when(~F.col(f"has_{column}"), column))
    broken_references = F.array_compact(F.array(*fk_violations).cast("array<string>"))
    is_key_complete = reduce(operator.and_, map(F.isnotnull, relation.key))
    key = F.when(is_key_complete, F.struct(*relation.key)).alias("_key")
    flagged_df = df.select(
        *source.columns,
        key,
        broken_references.alias("broken_references"),
        (F.size(broken_references) == 0).alias("has_parent"),
        F.lit(False).alias("too_long"),
    )
    target, rejects = (
        open_table(spark, location, s) for s in (relation.target, relation.rejects)
    )
    orphan_refs = F.when(F.col("disposition") == ORPHAN, F.col("broken_references"))
    with sorted_out(flagged_df, "_key", source.select(key)) as (valid_df, rejected_df):
        run_concurrently(
            spark,
            lambda: target.append(add_load_date(valid_df, load_date)),
            lambda: rejects.append(
                rejected_df.withColumn("broken_references", orphan_refs)
            ),
        )


def audit_relation(source: DataFrame, relation: Relation, location: str) -> DataFrame:
    """Audit a loaded target with aggregates and anti joins independent of the load logic.

    Returns one row counting ``bad_keys`` (duplicated or containing a null), distinct
    ``bad_references``, and ``unaccounted_rows`` (source rows neither loaded nor rejected).
    """
    spark = source.sparkSession
    target_df = scan_table(spark, location, relation.target)
    is_bad_key = reduce(operator.or_, map(F.isnull, relation.key), F.col("count") > 1)
    key_counts_df = target_df.groupBy(*relation.key).count()
    unmatched_df = spark.range(0).select()
    for column, parent in relation.references.items():
        parent_keys_df = (
            scan_table(spark, location, parent.target).select(*parent.key).toDF(column)
        )
        fk_df = target_df.select(column).distinct()
        unmatched_df = unmatched_df.union(
            fk_df.join(parent_keys_df, column, "left_anti").select()
        )
    metrics_df = combine_metrics(
        count_rows(source, "source_count"),
        key_counts_df.agg(
            total("count").alias("target_count"),
            F.count_if(is_bad_key).alias("bad_keys"),
        ),
        count_rows(scan_table(spark, location, relation.rejects), "skipped_count"),
        count_rows(unmatched_df, "bad_references"),
    )
    unaccounted_count = F.expr("source_count - target_count - skipped_count")
    return metrics_df.withColumn("unaccounted_rows", unaccounted_count)

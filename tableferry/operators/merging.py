"""Upserts that merge the latest version of each source key into a table."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.operators.constraints import enforce_constraints, exceeds_widths
from tableferry.operators.disposition import (
    LOAD,
    NULL_KEY,
    ORPHAN,
    TOO_LONG,
    add_validation_flags,
)
from tableferry.operators.joins import filter_by_keys
from tableferry.operators.loading import LoadConfig, append_idempotently, add_load_date
from tableferry.operators.ordering import add_running_aggregates
from tableferry.operators.reconciliation import list_differences
from tableferry.session import run_concurrently
from tableferry.sources.spec import Field, TableSpec
from tableferry.sources.table import Table
from tableferry.sources.workspace import materialize, staged


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Return the maximum ``order_columns`` tuple for each key, with nulls sorting lowest.

    Unlike a ranking window, an aggregate reduces hot keys map-side before the shuffle.
    """
    latest_df = df.groupBy(*keys).agg(F.max(F.struct(*order_columns)).alias("_newest"))
    return latest_df.select(*keys, "_newest.*")


def diff_versions(
    versions_df: DataFrame, key: str, version: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return a row per key, version and changed column, with string ``old_value`` and ``new_value``.

    Each version is compared with the previous one in merge precedence order.
    """
    order_columns = [version, *value_columns]
    # In this order, the previous version is the running maximum of all preceding rows.
    history_df = add_running_aggregates(
        versions_df.select(key, F.struct(*order_columns).alias("new")),
        order=["new"],
        maxima={"old": F.col("new")},
        group=key,
    )
    updates_df = history_df.filter(F.isnotnull("old")).withColumn(
        version, F.col("new")[version]
    )
    column_pairs = {
        name: (F.col("old")[name], F.col("new")[name]) for name in value_columns
    }
    return list_differences(
        updates_df, [key, version], column_pairs, ("old_value", "new_value")
    )


def find_changed_rows(
    target: DataFrame, updates_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return updates (one per key) that differ from the target, labeled ``inserted`` or ``updated``."""
    values_struct = F.struct(*spec.values)
    existing_df = filter_by_keys(target, updates_df, spec.key).select(
        spec.key, values_struct.alias("old")
    )
    action = F.when(F.isnull("old"), "inserted").otherwise("updated")
    changed_df = updates_df.join(existing_df, spec.key, "left").filter(
        ~values_struct.eqNullSafe(F.col("old"))
    )
    return changed_df.select(spec.key, *spec.values, action.alias("merge_action"))


def get_merged_versions_table(target: Table, version_type: str = "timestamp") -> Table:
    """Return the history table of merged versions that incoming versions are compared against."""
    version_field = Field("_version", version_type)
    return target.beside(
        target.spec.extended(version_field, name=f"{target.spec.name}_versions")
    )


def upsert(
    source: DataFrame,
    route: LoadConfig,
    version: str,
    load_date: datetime | None = None,
) -> DataFrame:
    """Upsert the latest ``version`` of each key and return the target rows with ``merge_action``.

    Null keys, orphans and rows exceeding column widths are rejected first, so an older valid
    version can still be selected. Ties are broken by the greatest cleansed values. Previously
    merged versions are also compared, so the result is independent of how the input is batched.

    The target is replaced atomically. Unchanged rows are copied, but are not shuffled as long as
    the change set is small.
    """
    target, spec = route.target, route.target.spec
    history_table = get_merged_versions_table(target, dict(source.dtypes)[version])
    order_columns = ["_version", *spec.values]
    classified_df = classify_versions(source, spec, route.mapping, route.parent_rows())
    is_valid = F.col("disposition") == LOAD
    incoming_df = route.cleanse(classified_df.filter(is_valid)).select(
        spec.key, version, *spec.values
    )
    rejected_df = add_load_date(classified_df.filter(~is_valid), load_date)
    history_df = filter_by_keys(history_table.read(), source, spec.key).select(
        spec.key, *order_columns
    )
    candidates_df = history_df.withColumn("_known", F.lit(True)).union(
        incoming_df.select("*", F.lit(False))
    )
    with staged(
        get_latest_versions(candidates_df, [spec.key], [*order_columns, "_known"])
    ) as latest_df:
        changed_df, *_ = run_concurrently(
            source.sparkSession,
            lambda: materialize(find_changed_rows(target.read(), latest_df, spec)),
            lambda: enforce_constraints(add_load_date(latest_df, load_date), spec),
            lambda: append_idempotently(route.rejects, rejected_df, "merge"),
        )
        history_table.append(latest_df.filter(~F.col("_known")))
    unchanged_df = target.read().join(changed_df, spec.key, "left_anti")
    target.replace(
        unchanged_df.unionByName(spec.conform(add_load_date(changed_df, load_date)))
    )
    actions_df = changed_df.select(spec.key, "merge_action")
    return (
        target.read().join(actions_df, spec.key, "left").fillna("kept", "merge_action")
    )


def classify_versions(
    source: DataFrame,
    spec: TableSpec,
    mapping: Mapping[str, Column],
    parents: DataFrame | None,
) -> DataFrame:
    """Add a ``disposition`` column to raw versions: the rejection reason, or ``load`` if valid."""
    if parents is not None:
        parents = filter_by_keys(parents, source, spec.parent_key)
    disposition = (
        F.when(F.isnull(spec.key), NULL_KEY)
        .when(~F.col("has_parent"), ORPHAN)
        .when(F.col("too_long"), TOO_LONG)
        .otherwise(LOAD)
    )
    flagged_df = add_validation_flags(
        source, spec, parents, exceeds_widths(mapping, spec.widths)
    )
    return flagged_df.withColumn("disposition", disposition)

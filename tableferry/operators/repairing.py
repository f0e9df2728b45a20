"""Resynchronize a target table with its source, changing only the incorrect rows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.operators.constraints import enforce_constraints, exceeds_widths
from tableferry.operators.disposition import add_validation_flags, sorted_out
from tableferry.operators.joins import find_unmatched_rows, mark_matches
from tableferry.operators.loading import LoadConfig, append_idempotently, add_load_date
from tableferry.operators.spreading import repartition_by_row_count
from tableferry.session import run_concurrently
from tableferry.sources.spec import Field, TableSpec
from tableferry.sources.table import Table
from tableferry.sources.workspace import materialize

INSERTED = "inserted"
CORRECTED = "corrected"
RETIRED = "retired"


def archive(target: Table) -> Table:
    """Return the archive table, which holds pre-repair row versions and the ``action`` taken."""
    return target.beside(
        target.spec.extended(Field("action"), name=f"{target.spec.name}_archive")
    )


def repair(
    source_df: DataFrame, config: LoadConfig, load_date: datetime | None = None
) -> DataFrame:
    """Insert, update and delete target rows; return the changed keys found by ``find_repairs``.

    Invalid source rows overwrite the configured rejects table and do not affect target rows with
    the same key. Previous versions are archived before the target is atomically replaced, so
    rerunning after an interruption gives the same result and a second repair is a no-op.
    """
    spark = source_df.sparkSession
    target = config.target
    parents_df = config.parent_rows()
    spec, target_df = target.spec, target.read()
    too_long = exceeds_widths(config.mapping, spec.widths)
    flagged_source_df = add_validation_flags(
        source_df, spec, parents_df, too_long, pack=True
    )
    with sorted_out(flagged_source_df, spec.key, source_df) as (valid_df, rejected_df):
        flagged_target_df = add_validation_flags(target_df, spec, parents_df, pack=True)
        repairs_df = find_repairs(
            flagged_target_df, config.cleanse(valid_df), rejected_df, spec
        )
        repairs_df, _ = run_concurrently(
            spark,
            lambda: materialize(repairs_df),
            lambda: config.rejects.replace(rejected_df),
        )
    if not repairs_df.isEmpty():
        upserts_df = add_load_date(
            repairs_df.dropna(subset="new").select(spec.key, "new.*"), load_date
        )
        previous_df = repairs_df.dropna(subset="old").select(
            spec.key, "old.*", "load_date", "action"
        )
        enforce_constraints(upserts_df, spec, parents_df)
        append_idempotently(archive(target), previous_df, "repair", dated=True)
        target.replace(
            find_unmatched_rows(target_df, repairs_df, spec.key).unionByName(upserts_df)
        )
    return repairs_df.select(spec.key, "action", "changed_columns")


def find_repairs(
    target_df: DataFrame, valid_df: DataFrame, rejected_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return each key to repair with its ``action``, ``old``, ``new`` and ``changed_columns``.

    A valid source row is inserted if the target lacks it, and updates a target row that differs.
    Any other target row is deleted (``retired``) if its key is missing from the source or its
    ``has_parent`` flag is false.
    """
    values = F.struct(*spec.values)
    old_df = target_df.select(spec.key, values.alias("old"), "load_date", "has_parent")
    new_df = spec.conform(valid_df).select(spec.key, values.alias("new"))
    row_count = target_df.count() + valid_df.count()
    old_df, new_df = (
        repartition_by_row_count(df, [spec.key], row_count) for df in (old_df, new_df)
    )
    diff_df = old_df.join(new_df, spec.key, "full").filter("NOT old <=> new")
    rejected_keys_df = rejected_df.select(spec.key).distinct()
    flagged_df = mark_matches(
        diff_df, rejected_keys_df, spec.key, "in_source", pack=True
    )
    action = (
        F.when(F.isnull("old"), INSERTED)
        .when(F.isnotnull("new"), CORRECTED)
        .when(F.expr("NOT in_source OR NOT has_parent"), RETIRED)
    )
    changed_names = (
        F.when(~F.col("old")[n].eqNullSafe(F.col("new")[n]), n) for n in spec.values
    )
    changed_columns = F.when(action == CORRECTED, F.concat_ws(",", *changed_names))
    repairs_df = flagged_df.withColumns(
        {"action": action, "changed_columns": changed_columns}
    )
    return repairs_df.dropna(subset="action").drop("in_source", "has_parent")

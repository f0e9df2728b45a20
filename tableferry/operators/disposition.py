"""Classify each source row of an insert-only load as loadable or skipped, with a skip reason.

This takes three steps. ``add_validation_flags`` runs the row-level checks,
``find_conflicting_keys`` finds conflicts with other rows, and ``classify_rows`` combines the two.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.operators.constraints import find_duplicate_keys
from tableferry.operators.joins import lookup, mark_matches
from tableferry.sources.sizes import is_broadcastable
from tableferry.sources.spec import TableSpec
from tableferry.sources.workspace import materialize, scratch_folder

NULL_KEY = "null_key"
ALREADY_LOADED = "already_loaded"
ORPHAN = "orphan"
DUPLICATE_KEY = "duplicate_key"
TOO_LONG = "too_long"
LOAD = "load"

# The reasons to skip a row, in order of precedence.
SKIP_REASONS = (NULL_KEY, ALREADY_LOADED, ORPHAN, DUPLICATE_KEY, TOO_LONG)


def plan_load(
    source: DataFrame,
    target: DataFrame,
    spec: TableSpec,
    parents: DataFrame | None = None,
) -> DataFrame:
    """Return the source rows with the ``disposition`` that a load into ``target`` would assign.

    Source, target and parents are each joined once; duplicates are then counted only among the
    rows that have a parent and are not loaded yet.
    """
    key = spec.key
    is_candidate = F.expr("has_parent AND NOT loaded")
    flagged_df = mark_matches(source, target, key, "loaded", pack=True, origin=source)
    validated_df = materialize(
        add_validation_flags(flagged_df, spec, parents, pack=True, origin=source)
    )
    candidates_df = validated_df.filter(is_candidate)
    duplicate_keys = find_duplicate_keys(candidates_df, key).select(key)
    if not is_broadcastable(validated_df):
        duplicate_keys = materialize(duplicate_keys)
    checked_df = mark_matches(
        candidates_df, duplicate_keys, key, "repeated", pack=True, origin=candidates_df
    )
    ineligible_df = validated_df.filter(~is_candidate).withColumn(
        "repeated", F.lit(False)
    )
    disposition = F.expr(_build_disposition_sql(key, "repeated")).alias("disposition")
    return checked_df.unionByName(ineligible_df).select(*source.columns, disposition)


@contextmanager
def sorted_out(
    rows: DataFrame, key: str, keys: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Split flagged rows into rows to load and rows to skip, the latter in ``classify_rows`` form.

    ``keys`` is any cheap-to-scan table in which every duplicate key of ``rows`` is also duplicated.
    A single pass stages the rows and flags the clearly valid ones; only the rest are classified.
    """
    is_valid = F.isnotnull(key) & F.expr("has_parent AND NOT too_long AND NOT repeated")
    with scratch_folder(rows.sparkSession) as scratch_dir:
        duplicate_keys = find_duplicate_keys(keys, key).select(key)
        if not is_broadcastable(rows):
            duplicate_keys = materialize(duplicate_keys, f"{scratch_dir}/repeats")
        flagged_df = mark_matches(
            rows, duplicate_keys, key, "repeated", pack=True, origin=rows
        )
        validated_df = flagged_df.select(
            *rows.columns, "repeated", is_valid.alias("sound")
        )
        # Partitioning the output by validity would make each task sort its rows and spill.
        staged_df = materialize(validated_df, f"{scratch_dir}/rows")
        duplicates_df = staged_df.filter("NOT sound AND repeated").select(rows.columns)
        invalid_unique_df = staged_df.filter("NOT sound AND NOT repeated").select(
            rows.columns
        )
        conflicting_keys = find_conflicting_keys(duplicates_df, key)
        # Rows with a unique key cannot conflict, so they need no shuffle.
        classified_unique_df = classify_rows(
            invalid_unique_df, key, conflicting_keys.limit(0)
        )
        classified_df = classify_rows(duplicates_df, key, conflicting_keys).union(
            classified_unique_df
        )
        dispositions_df = materialize(classified_df, f"{scratch_dir}/judged")
        is_loadable = F.col("disposition") == LOAD
        accepted_dfs = (
            df.select(rows.columns)
            for df in (staged_df.filter("sound"), dispositions_df[is_loadable])
        )
        yield DataFrame.union(*accepted_dfs), dispositions_df.filter(~is_loadable)


def add_validation_flags(
    rows: DataFrame,
    spec: TableSpec,
    parents: DataFrame | None = None,
    too_long: Column | None = None,
    pack: bool = False,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add the ``has_parent`` (always true without ``parents``) and ``too_long`` flags."""
    if parents is None:
        rows = rows.withColumn("has_parent", F.lit(True))
    else:
        rows = mark_matches(rows, parents, spec.parent_key, "has_parent", pack, origin)
    return rows.withColumn("too_long", F.lit(False) if too_long is None else too_long)


def find_conflicting_keys(
    rows: DataFrame,
    key: str,
    target: DataFrame | None = None,
    sequence_col: str | None = None,
) -> DataFrame:
    """Return the keys of flagged rows that are duplicated or already exist in ``target``.

    Each result shows whether the key is already ``loaded``, how many of its rows have a parent
    (``contenders``), and whether the load ``inserts`` it. Rows are counted by aggregation, since
    a window would send all rows of a hot key to one task.

    If ``sequence_col`` is given, its values identify successive loads, and a key inserted by one
    counts as loaded for all later ones. A backlog of any length is thus processed in one pass
    over the target, with the same result as running the loads sequentially.
    """
    group_cols = [key, sequence_col] if sequence_col else [key]
    key_stats = (
        rows.dropna(subset=key)
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("count_if(has_parent) AS contenders"),
            F.expr(
                "count_if(has_parent) = 1 AND NOT any(has_parent AND too_long) AS inserts"
            ),
        )
    )
    is_loaded = F.lit(False)
    if target is not None:
        key_stats = key_stats.join(
            target.select(key, F.lit(True).alias("stored")), key, "left"
        )
        is_loaded = F.isnotnull("stored")
    if sequence_col:
        # After the aggregation a key has one row per load, so this window stays small.
        key_window = Window.partitionBy(key).orderBy(sequence_col)
        previously_inserted = F.bool_or("inserts").over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_loaded |= previously_inserted.eqNullSafe(True)
    return (
        key_stats.withColumn("loaded", is_loaded)
        .filter("loaded OR copies > 1")
        .select(*group_cols, "loaded", "contenders", "inserts")
    )


def classify_rows(rows: DataFrame, key: str, conflicting_keys: DataFrame) -> DataFrame:
    """Add a ``disposition`` to flagged rows: the first applicable skip reason, or else ``load``.

    If several eligible rows share a key, all are marked ``duplicate_key`` and none is loaded.
    ``key_lands`` indicates whether the row's key exists in the target after the load.
    """
    disposition_sql = _build_disposition_sql(key, "contenders > 1")
    join_keys = conflicting_keys.drop("loaded", "contenders", "inserts").columns
    return lookup(rows, conflicting_keys, join_keys, "left").select(
        *rows.columns,
        F.expr(disposition_sql).alias("disposition"),
        F.expr(f"coalesce(loaded OR inserts, {disposition_sql} = '{LOAD}')").alias(
            "key_lands"
        ),
    )


def _build_disposition_sql(key: str, duplicate_condition: str) -> str:
    return f"""
        CASE WHEN `{key}` IS NULL THEN '{NULL_KEY}'
             WHEN loaded THEN '{ALREADY_LOADED}'
             WHEN NOT has_parent THEN '{ORPHAN}'
             WHEN {duplicate_condition} THEN '{DUPLICATE_KEY}'
             WHEN too_long THEN '{TOO_LONG}'
             ELSE '{LOAD}' END
    """

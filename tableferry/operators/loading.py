"""Insert-only loads that cleanse, validate and atomically append new rows."""

import logging
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tableferry.operators.constraints import ConstraintError, enforce_constraints
from tableferry.operators.disposition import (
    LOAD,
    add_validation_flags,
    plan_load,
    sorted_out,
)
from tableferry.operators.joins import (
    find_unmatched_rows,
    lookup,
    mark_matches,
    filter_by_keys,
)
from tableferry.session import run_concurrently
from tableferry.sources.catalog import StagedCatalogWrite, CatalogTable
from tableferry.sources.folders import unique_name
from tableferry.sources.spec import Field, TableSpec
from tableferry.sources.table import StagedWrite, Table
from tableferry.sources.workspace import staged

logger = logging.getLogger(__name__)

LOAD_LOG = TableSpec(
    "load_log",
    (
        Field("table_name"),
        Field("batch_name"),
        Field("load_date", "timestamp"),
        Field("return_code", "int"),
        Field("source_count", "bigint"),
        Field("target_count", "bigint"),
        Field("inserted_count", "bigint"),
        Field("migrated_count", "bigint"),
        Field("rejected_count", "bigint"),
        Field("error_message"),
    ),
)


@dataclass(frozen=True)
class LoadConfig:
    """The tables and cleansing rules used by a load.

    ``mapping`` maps column names to cleansing expressions. ``rejects`` stores the raw skipped
    rows with their rejection reason. ``parents`` is the table referenced by the foreign key.
    """

    target: Table | CatalogTable
    mapping: Mapping[str, Column]
    rejects: Table | CatalogTable
    parents: Table | CatalogTable | None = None

    def __post_init__(self) -> None:
        # Rows are matched before they are cleansed, so a rewritten key would be loaded twice.
        spec = self.target.spec
        if mapped_keys := {spec.key, spec.parent_key} & set(self.mapping):
            raise ValueError(
                f"keys must be cleansed in the source, not by the mapping: {mapped_keys}"
            )

    def cleanse(self, df: DataFrame) -> DataFrame:
        """Apply the cleansing rules, leaving unmapped columns unchanged."""
        return df.withColumns(dict(self.mapping))

    def parent_rows(self) -> DataFrame | None:
        """Return a snapshot of the parent table, or None if no parent is configured."""
        return self.parents.read() if self.parents else None


@dataclass(frozen=True)
class LoadResult:
    """The status and row counts of a load. Counts are None if it failed before computing them.

    ``inserted_count`` counts rows inserted by this run, so it is 0 on a rerun. ``migrated_count``
    counts source rows whose key is in the target after the load, so it is unchanged on a rerun.
    """

    table_name: str
    batch_name: str
    load_date: datetime
    source_count: int | None = None
    target_count: int | None = None
    inserted_count: int | None = None
    migrated_count: int | None = None
    error_message: str | None = None

    @property
    def return_code(self) -> int:
        """0 on success, 1 on failure."""
        return int(self.error_message is not None)

    @property
    def rejected_count(self) -> int | None:
        """The number of source rows whose key is not in the target."""
        return (
            None
            if self.source_count is None
            else self.source_count - self.migrated_count
        )

    def as_record(self) -> dict[str, object]:
        """Return this result as a load log record."""
        return {name: getattr(self, name) for name in LOAD_LOG.columns}


def add_load_date(df: DataFrame, load_date: datetime | None = None) -> DataFrame:
    """Add a ``load_date`` column, defaulting to the current timestamp at write time."""
    return df.withColumn(
        "load_date", F.lit(load_date) if load_date else F.current_timestamp()
    )


def write_and_validate_draft(
    df: DataFrame,
    staged_write: StagedWrite | StagedCatalogWrite,
    batch_name: str,
    parents: DataFrame | None = None,
) -> str | None:
    """Stage rows with new keys and return the constraint violation message, or None if valid.

    Rows are computed once and validated in staging, so the table receives exactly the validated
    data even if the source changes or tasks are retried.
    """
    staged_write.write(df, batch_name)
    try:
        enforce_constraints(staged_write.scan(), staged_write.table.spec, parents)
    except ConstraintError as error:
        return str(error)
    return None


def append_idempotently(
    table: Table | CatalogTable, df: DataFrame, job_type: str, dated: bool = False
) -> None:
    """Append rows not already written by this job type, preserving duplicates in the input.

    Unless ``dated`` is set, the comparison ignores ``load_date``, so rows keep their original date.
    """
    df = table.spec.conform(df)
    if table.exists():
        row_struct = F.struct(*(df if dated else df.drop("load_date")).columns).alias(
            "_content"
        )
        existing_df = table.read_written_by(job_type).select(row_struct).distinct()
        df = lookup(df.select("*", row_struct), existing_df, ["_content"], "left_anti")
    table.append(df, f"{job_type}-{unique_name()}")


def load_new_rows(
    source: DataFrame, route: LoadConfig, load_date: datetime | None = None
) -> LoadResult:
    """Insert source rows whose key is not in the target. Existing rows are never updated.

    Rows with null keys, orphans and all rows with a duplicate key go to the rejects table, and
    are not written again on reruns. Any other constraint violation fails the load. In both cases
    the result is appended to the load log.

    Rejects are written before the new rows are published. Otherwise, an orphan that shares a key
    with an inserted row would appear to be already loaded.
    """
    target = route.target
    parents = route.parent_rows()
    initial_result = _init_load_result(route, load_date)
    key = target.spec.key
    target_df = target.read()
    observation = Observation()
    unmatched_df = find_unmatched_rows(source, target_df, key)
    flagged_df = add_validation_flags(
        unmatched_df, target.spec, parents, pack=True, origin=source
    )
    with sorted_out(flagged_df, key, source) as (
        valid_df,
        rejected_df,
    ), target.draft() as staged_write:
        insert_df = _observe_counts(
            add_load_date(route.cleanse(valid_df), initial_result.load_date),
            observation,
        )
        (
            error,
            _,
            source_count,
            existing_count,
            (skipped_count, skipped_matched_count),
        ) = run_concurrently(
            source.sparkSession,
            lambda: write_and_validate_draft(
                insert_df, staged_write, initial_result.batch_name, parents
            ),
            lambda: append_idempotently(
                route.rejects,
                add_load_date(rejected_df, initial_result.load_date),
                "load",
            ),
            source.count,
            target_df.count,
            rejected_df.agg(F.count("*"), F.count_if("key_lands")).first,
        )
        if not error:
            staged_write.publish(initial_result.batch_name)
    valid_count = observation.get["rows"]
    inserted_count = 0 if error else valid_count
    result = replace(
        initial_result,
        source_count=source_count,
        target_count=existing_count + inserted_count,
        inserted_count=inserted_count,
        migrated_count=source_count
        - skipped_count
        + (-valid_count if error else skipped_matched_count),
        error_message=error,
    )
    _write_load_log(target, [result])
    return _log_result(result)


def load_in_chunks(
    source: DataFrame,
    route: LoadConfig,
    num_chunks: int,
    load_date: datetime | None = None,
) -> Iterator[LoadResult]:
    """Load consecutive integer key ranges sequentially, yielding each result once it is persisted.

    An interruption loses at most one chunk of work. The ranges cover every row and never split a
    key across chunks, so together they insert the same rows as a single load.
    """
    spec = route.target.spec
    key, boundaries = F.col(spec.key), []
    if num_chunks > 1:
        keys_df = source.select(*filter(None, (spec.key, spec.parent_key)))
        plan_df = plan_load(keys_df, route.target.read(), spec, route.parent_rows())
        min_key, max_key = (
            plan_df.filter(F.col("disposition") == LOAD)
            .agg(F.min(key), F.max(key))
            .first()
        )
        if min_key != max_key:
            boundaries = sorted(
                {
                    min_key + (max_key - min_key) * i // num_chunks
                    for i in range(1, num_chunks)
                }
            )
    for boundary in boundaries:
        yield load_new_rows(source.filter(key <= boundary), route, load_date)
        source = source.filter((key > boundary) | key.isNull())
    yield load_new_rows(source, route, load_date)


def load_strictly(
    source: DataFrame,
    route: LoadConfig,
    load_date: datetime | None = None,
    loaded_keys: DataFrame | None = None,
) -> LoadResult:
    """Atomically insert all new non-orphan rows. Duplicate keys also fail the load.

    Intended for schedulers: failures are reported through the return code instead of raised, and
    1 always means the target is unchanged. If the source keys already in the target are known,
    pass them as ``loaded_keys``.
    """
    result = initial_result = _init_load_result(route, load_date)
    try:
        existing_df = route.target.read() if loaded_keys is None else loaded_keys
        with route.target.draft() as staged_write:
            result = _prepare_strict_load(
                source, route, existing_df, staged_write, initial_result
            )
            if not result.return_code:
                staged_write.publish(initial_result.batch_name)
    except (PySparkException, Py4JJavaError, OSError) as error:
        logger.exception("the load into %s broke down", route.target.path)
        if initial_result.batch_name not in route.target.batches():
            result = replace(initial_result, error_message=str(error))
    return _log_result(result)


def load_strict_batches(
    source: DataFrame,
    route: LoadConfig,
    sequence_column: str,
    load_date: datetime | None = None,
) -> dict[Any, LoadResult]:
    """Run a strict load for each value of ``sequence_column``, in ascending order.

    Loads run sequentially because which rows are new depends on which earlier loads failed. Keys
    are looked up in the target once for all batches. The results are appended to the load log.
    """
    key, results = route.target.spec.key, {}
    with staged(
        filter_by_keys(route.target.read().select(key), source, key)
    ) as loaded_keys:
        for (value,) in sorted(source.select(sequence_column).distinct().collect()):
            result = load_strictly(
                source.filter(F.col(sequence_column) == value),
                route,
                load_date,
                loaded_keys,
            )
            if result.batch_name in route.target.batches():
                loaded_keys = loaded_keys.union(
                    route.target.read(result.batch_name).select(key)
                )
            results[value] = result
    _write_load_log(route.target, results.values())
    return results


def _prepare_strict_load(
    source: DataFrame,
    route: LoadConfig,
    existing_df: DataFrame,
    staged_write: StagedWrite,
    initial_result: LoadResult,
) -> LoadResult:
    """Stage and validate the new rows, and compute all counts before publishing."""
    target = route.target
    parents = route.parent_rows()
    key, observation = target.spec.key, Observation()
    if parents is not None:
        parents = filter_by_keys(parents, source, target.spec.parent_key)
    flagged_df = mark_matches(
        add_validation_flags(source, target.spec, parents), existing_df, key, "loaded"
    )
    is_new = F.expr(f"`{key}` IS NOT NULL AND has_parent AND NOT loaded")
    insert_df = route.cleanse(
        _observe_counts(flagged_df, observation, new=is_new, loaded="loaded").filter(
            is_new
        )
    )
    error = write_and_validate_draft(
        add_load_date(insert_df, initial_result.load_date),
        staged_write,
        initial_result.batch_name,
        parents,
    )
    counts = observation.get
    inserted_count = newly_migrated_count = 0 if error else counts["new"]
    if inserted_count and parents is not None:
        # An orphan may share its key with an inserted row.
        newly_migrated_count = source.join(
            staged_write.scan(), key, "left_semi"
        ).count()
    return replace(
        initial_result,
        source_count=counts["rows"],
        target_count=target.read().count() + inserted_count,
        inserted_count=inserted_count,
        migrated_count=counts["loaded"] + newly_migrated_count,
        error_message=error,
    )


def _init_load_result(route: LoadConfig, load_date: datetime | None) -> LoadResult:
    load_timestamp = load_date or datetime.now(timezone.utc)
    return LoadResult(route.target.spec.name, unique_name(), load_timestamp)


def _observe_counts(
    df: DataFrame, observation: Observation, **conditions: Column | str
) -> DataFrame:
    """Observe the total row count (``rows``) and a count per condition during the write.

    Must not be followed by a shuffle: retried tasks are counted exactly once only in the final stage.
    """
    conditional_counts = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return df.observe(observation, F.count("*").alias("rows"), *conditional_counts)


def _write_load_log(target: Table, results: Iterable[LoadResult]) -> None:
    log_df = LOAD_LOG.frame(target.spark, [result.as_record() for result in results])
    target.beside(LOAD_LOG).append(log_df)


def _log_result(result: LoadResult) -> LoadResult:
    message = " ".join(f"{name}={value}" for name, value in result.as_record().items())
    logger.log(logging.WARNING if result.return_code else logging.INFO, "%s", message)
    return result

"""Incremental loads of dated refreshes, each applied exactly once and recorded in an audit log."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.operators.constraints import enforce_constraints, exceeds_widths
from tableferry.operators.disposition import (
    LOAD,
    SKIP_REASONS,
    classify_rows,
    find_conflicting_keys,
    add_validation_flags,
)
from tableferry.operators.joins import filter_by_keys
from tableferry.operators.loading import LoadConfig, add_load_date
from tableferry.session import run_concurrently
from tableferry.sources.spec import Field, TableSpec
from tableferry.sources.table import BATCH_COLUMN, StagedWrite, Table
from tableferry.sources.workspace import staged

_BATCH_PREFIX = "refresh-"
_LOG_FIELDS = (
    Field("refresh_date", "date"),
    *(
        Field(name, "bigint")
        for name in ("source_count", *SKIP_REASONS, "inserted", "target_count")
    ),
)


def refresh_batch_name(refresh_date: date) -> str:
    """Return the batch name for a refresh date, which is the same in every table."""
    return f"{_BATCH_PREFIX}{refresh_date.isoformat()}"


def refresh_batch_column() -> Column:
    """Return the batch name for each row's ``refresh_date``. A null date fails the job."""
    batch_name = F.concat(F.lit(_BATCH_PREFIX), F.col("refresh_date").cast("string"))
    return F.coalesce(batch_name, F.raise_error("a delivered row has no refresh_date"))


def read_refreshed_rows(target: Table) -> DataFrame:
    """Read the rows inserted by refreshes, each with its ``refresh_date``."""
    refreshed_df = target.scan().filter(F.col(BATCH_COLUMN).startswith(_BATCH_PREFIX))
    return refreshed_df.withColumn("refresh_date", _batch_date()).drop(BATCH_COLUMN)


def get_refresh_log(target: Table) -> Table:
    """Return the audit log table, with each refresh's disposition counts and resulting target count."""
    return target.beside(TableSpec(f"{target.spec.name}_log", _LOG_FIELDS))


def load_refreshes(
    loads: Sequence[tuple[DataFrame, LoadConfig]], load_date: datetime | None = None
) -> None:
    """Load refreshes in ascending ``refresh_date`` order. List parent tables before their children.

    The whole backlog is classified, staged and validated in one pass over each target's keys,
    shuffling only those present in the source. Loads are then published one at a time, with the
    log entry last. A restart skips logged loads and replays the rest against the table's prior
    state, so the counts are identical.
    """
    with ExitStack() as stack:
        backlogs: dict[Table, _Backlog] = {}
        for rows, route in loads:
            if route.parents in backlogs:
                parents = backlogs[route.parents].rows_afterwards
            else:
                parents = route.parents.scan() if route.parents else None
            backlogs[route.target] = stack.enter_context(
                _prepare_backlog(rows, route, parents, load_date)
            )
        for batch_name in sorted(
            {name for b in backlogs.values() for name in b.log.batches()}
        ):
            for backlog in backlogs.values():
                backlog.publish(batch_name)


@dataclass(frozen=True)
class _Backlog:
    """The staged output of all pending loads into one table."""

    inserted: StagedWrite
    skipped: StagedWrite
    log: StagedWrite
    rows_afterwards: DataFrame

    def publish(self, batch_name: str) -> None:
        for staged_write in (self.inserted, self.skipped, self.log):
            staged_write.publish(batch_name)


@contextmanager
def _prepare_backlog(
    rows: DataFrame,
    route: LoadConfig,
    parents: DataFrame | None,
    load_date: datetime | None,
) -> Iterator[_Backlog]:
    target = route.target
    log_table = get_refresh_log(route.target)
    logged_batches = log_table.batches()
    committed_df = target.scan().filter(
        ~F.col(BATCH_COLUMN).startswith(_BATCH_PREFIX)
        | F.col(BATCH_COLUMN).isin(logged_batches)
    )
    pending_df = rows.filter(~refresh_batch_column().isin(logged_batches))
    existing_df = filter_by_keys(committed_df, pending_df, target.spec.key)
    with (
        _stage_referenced_parents(parents, pending_df, target.spec) as parents,
        staged(_classify(pending_df, route, existing_df, parents)) as classified_df,
        target.draft() as staged_inserts,
        route.rejects.draft() as staged_rejects,
        log_table.draft() as staged_log,
    ):
        timestamped_df = add_load_date(classified_df, load_date)
        is_loadable = F.col("disposition") == LOAD

        def write_and_validate_inserts() -> None:
            staged_inserts.write(
                route.cleanse(timestamped_df.filter(is_loadable)),
                refresh_batch_column(),
            )
            enforce_constraints(staged_inserts.scan(), target.spec, parents)

        run_concurrently(
            target.spark,
            write_and_validate_inserts,
            lambda: staged_rejects.write(
                timestamped_df.filter(~is_loadable), refresh_batch_column()
            ),
            lambda: staged_log.write(
                _build_log_entries(classified_df, committed_df.count()),
                refresh_batch_column(),
            ),
        )
        yield _Backlog(
            staged_inserts,
            staged_rejects,
            staged_log,
            committed_df.unionByName(staged_inserts.scan()),
        )


def _stage_referenced_parents(
    parents: DataFrame | None, rows: DataFrame, spec: TableSpec
) -> AbstractContextManager[DataFrame | None]:
    """Stage the key and batch name of each parent referenced by ``rows``.

    ``parents`` may be a union of committed and staged rows. Spark 4.1 plans a subsequent join as if
    both union inputs kept the key lookup's partitioning, and fails when adaptive query execution
    changes either one.
    """
    if parents is None:
        return nullcontext()
    return staged(
        filter_by_keys(
            parents.select(spec.parent_key, BATCH_COLUMN), rows, spec.parent_key
        )
    )


def _classify(
    rows: DataFrame, route: LoadConfig, target: DataFrame, parents: DataFrame | None
) -> DataFrame:
    spec = route.target.spec
    rows = add_validation_flags(
        rows, spec, too_long=exceeds_widths(route.mapping, spec.widths)
    )
    if parents is not None:
        # A parent inserted by a refresh cannot satisfy foreign keys in earlier refreshes.
        valid_from = F.coalesce(_batch_date(), F.expr("DATE '0001-01-01'")).alias(
            "parent_since"
        )
        rows = rows.join(
            parents.select(spec.parent_key, valid_from), spec.parent_key, "left"
        )
        rows = rows.withColumn(
            "has_parent", F.expr("(parent_since <= refresh_date) IS TRUE")
        )
    return classify_rows(
        rows, spec.key, find_conflicting_keys(rows, spec.key, target, "refresh_date")
    )


def _build_log_entries(classified_df: DataFrame, existing_count: int) -> DataFrame:
    disposition = F.col("disposition")
    counts_df = classified_df.groupBy("refresh_date").agg(
        F.count("*").alias("source_count"),
        *(F.count_if(disposition == reason).alias(reason) for reason in SKIP_REASONS),
        F.count_if(disposition == LOAD).alias("inserted"),
    )
    # There is only one row per refresh, so an unpartitioned window is cheap.
    cumulative_inserted = F.sum("inserted").over(Window.orderBy("refresh_date"))
    return counts_df.withColumn("target_count", cumulative_inserted + existing_count)


def _batch_date() -> Column:
    date_text = F.substr(BATCH_COLUMN, F.lit(len(_BATCH_PREFIX) + 1))
    return F.when(
        F.col(BATCH_COLUMN).startswith(_BATCH_PREFIX), date_text.try_cast("date")
    )

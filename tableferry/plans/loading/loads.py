"""Full loads of the legacy tables into targets that may already be partially loaded."""

from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.operators.loading import (
    LOAD_LOG,
    LoadResult,
    load_in_chunks,
    load_new_rows,
)
from tableferry.plans.retail import CUSTOMERS, ENTITIES, ORDERS, Entity
from tableferry.plans.warehouse import Warehouse
from tableferry.sources.spec import Field
from tableferry.sources.table import Table, scan_table
from tableferry.sources.workspace import new_output_path

# Scheduled cutover time. Trial runs use it as the load date so their results are comparable.
CUTOVER_TIME = datetime(2025, 7, 1, 2, tzinfo=timezone.utc)


def migrate_customers(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    load_date: datetime | None = CUTOVER_TIME,
) -> DataFrame:
    """Cleanse the source customers, append those not yet loaded, and return the inserted rows.

    All rows with a duplicate id go to ``rejected_customers``, since there is no survivorship rule.
    Any value that exceeds its column width fails the load. The row counts or the error are
    recorded in ``load_log``.
    """
    warehouse = Warehouse.open(
        spark, data_dir, target_dir, [CUSTOMERS], allow_catalog=True
    )
    return _read_inserted_rows(
        warehouse, CUSTOMERS, load_entity(warehouse, data_dir, CUSTOMERS, load_date)
    )


def migrate_orders(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    load_date: datetime | None = CUTOVER_TIME,
) -> DataFrame:
    """Cleanse the source orders, append the new ones whose customer is loaded, and return them.

    An invalid date, amount or status is set to null without rejecting the row. Orphans and
    duplicate ids go to ``rejected_orders``, and row counts are recorded in ``load_log``.
    """
    warehouse = Warehouse.open(spark, data_dir, target_dir, allow_catalog=True)
    return _read_inserted_rows(
        warehouse, ORDERS, load_entity(warehouse, data_dir, ORDERS, load_date)
    )


def rerun_migration(
    spark: SparkSession, data_dir: str, target_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Run both loads repeatedly and report the counts per run to demonstrate idempotency."""
    target_dir = target_dir or new_output_path(spark, "warehouse")
    records = [
        {"run_no": run_no, "entity": entity.name, **result.as_record()}
        for run_no in range(1, runs + 1)
        for entity, result in zip(
            ENTITIES, run_load_steps(spark, data_dir, target_dir), strict=True
        )
    ]
    results_df = LOAD_LOG.extended(Field("run_no", "int"), Field("entity")).frame(
        spark, records
    )
    return results_df.select(
        "run_no",
        "entity",
        "source_count",
        "target_count",
        "inserted_count",
        (F.col("source_count") - F.col("inserted_count")).alias("not_inserted_count"),
        F.col("migrated_count").alias("present_count"),
        F.col("rejected_count").alias("absent_count"),
    )


def resume_migration(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Simulate a restart by interrupting the order load and rerunning the whole job.

    The second attempt relies only on the state persisted in ``target_dir``. Returns the orders
    inserted across both attempts, which match those of an uninterrupted run.
    """
    target_dir = target_dir or new_output_path(spark, "warehouse")
    for result in run_load_steps(spark, data_dir, target_dir, order_installments=2):
        if result.table_name == ORDERS.target.name:
            break
    list(run_load_steps(spark, data_dir, target_dir))
    return Table(spark, target_dir, ORDERS.target).read_appended().drop("load_date")


def run_load_steps(
    spark: SparkSession,
    data_dir: str,
    target_dir: str,
    load_date: datetime | None = None,
    order_installments: int = 1,
) -> Iterator[LoadResult]:
    """Load customers and then orders, yielding each step's result once it is persisted."""
    warehouse = Warehouse.open(spark, data_dir, target_dir)
    yield load_entity(warehouse, data_dir, CUSTOMERS, load_date)
    orders = scan_table(spark, data_dir, ORDERS.source)
    yield from load_in_chunks(
        orders, warehouse.route(ORDERS), order_installments, load_date
    )


def load_entity(
    warehouse: Warehouse,
    data_dir: str,
    entity: Entity,
    load_date: datetime | None = None,
) -> LoadResult:
    """Load one entity's legacy table into the warehouse."""
    source = scan_table(warehouse.spark, data_dir, entity.source)
    return load_new_rows(source, warehouse.route(entity), load_date)


def _read_inserted_rows(
    warehouse: Warehouse, entity: Entity, result: LoadResult
) -> DataFrame:
    """Read the rows a load inserted. In a catalog table, only the load date identifies them."""
    target = warehouse.table(entity.target)
    if isinstance(target, Table):
        return target.read(result.batch_name)
    return target.read().filter(
        (F.col("load_date") == result.load_date) & (result.inserted_count > 0)
    )

"""Streaming loads of new customers and orders with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tableferry.operators.refreshes import (
    load_refreshes,
    get_refresh_log,
    read_refreshed_rows,
)
from tableferry.plans.retail import CUSTOMERS, ENTITIES, ORDERS, Entity
from tableferry.plans.warehouse import Warehouse
from tableferry.sources.table import Table
from tableferry.streaming import feed


def load_continuously(
    landing_table: Table, warehouse: Warehouse, entity: Entity
) -> DataStreamWriter:
    """Load refreshes into an entity's target, with the same rejects and log as the nightly job.

    Refreshes in the same micro-batch are still validated in order, so the result is independent
    of batch boundaries. Orders are validated against the customers present at processing time.
    The checkpoint is tied to the log's generation, so recreating the targets reloads all refreshes.
    """
    route = warehouse.route(entity)
    return feed.for_each_trigger(
        feed.read_stream(landing_table),
        warehouse.folder,
        f"load_{entity.name}_{get_refresh_log(route.target).generation}",
        lambda batch_df, _: load_refreshes([(batch_df, route)]),
    )


def stream_migrate_customers(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    refreshes_per_trigger: int = feed.REFRESHES_PER_TRIGGER,
) -> DataFrame:
    """Stream customer refreshes into the target; return the inserted rows with their refresh date."""
    warehouse = Warehouse.open(spark, data_dir, target_dir, [CUSTOMERS])
    return _replay_loads(data_dir, warehouse, CUSTOMERS, refreshes_per_trigger)


def stream_migrate_orders(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    refreshes_per_trigger: int = feed.REFRESHES_PER_TRIGGER,
) -> DataFrame:
    """Stream order refreshes into the target, quarantining orphans; return the inserted rows."""
    warehouse = Warehouse.open(spark, data_dir, target_dir, ENTITIES)
    return _replay_loads(data_dir, warehouse, ORDERS, refreshes_per_trigger)


def _replay_loads(
    data_dir: str, warehouse: Warehouse, entity: Entity, refreshes_per_trigger: int
) -> DataFrame:
    landing_table = feed.open_landing_table(
        warehouse.spark, warehouse.folder, entity.refresh
    )
    feed.replay_refreshes(
        data_dir,
        [landing_table],
        load_continuously(landing_table, warehouse, entity),
        refreshes_per_trigger,
    )
    return read_refreshed_rows(warehouse.table(entity.target)).drop("load_date")

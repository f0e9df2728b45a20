"""Step-by-step migration, for teams that review each step's result before running the next."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators.metrics import union_with_labels
from tableferry.plans.loading.loads import migrate_customers, migrate_orders
from tableferry.plans.loading.previews import pending_rows
from tableferry.plans.retail import ENTITIES
from tableferry.plans.warehouse import Warehouse
from tableferry.sources.catalog import CATALOG_PREFIX, parse_namespace, create_namespace
from tableferry.sources.folders import qualify_path
from tableferry.sources.workspace import materialize


def create_targets(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Create or replace both typed targets as empty tables and return the pending row counts."""
    return pending_rows(
        spark, data_dir, Warehouse.create_empty(spark, target_dir).folder
    )


def migrate_between_databases(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Create the targets, load customers, load orders, and count pending rows after each step.

    Both locations are normally ``catalog:<namespace>``. Legacy tables stored in a directory are
    first registered in a new namespace. If ``target_dir`` is omitted, a new namespace is also
    created for the targets.
    """
    source = (
        data_dir
        if parse_namespace(data_dir)
        else _register_legacy_tables(spark, data_dir)
    )
    target = target_dir or CATALOG_PREFIX + create_namespace(spark, "reporting")
    counts_by_step = {1: materialize(create_targets(spark, source, target))}
    for step_no, load_fn in enumerate((migrate_customers, migrate_orders), 2):
        load_fn(spark, source, target, load_date=None)
        counts_by_step[step_no] = materialize(pending_rows(spark, source, target))
    return union_with_labels("step_no", counts_by_step)


def _register_legacy_tables(spark: SparkSession, data_dir: str) -> str:
    """Register a directory's legacy tables as external catalog tables, without copying data."""
    namespace = create_namespace(spark, "legacy")
    for spec in (entity.source for entity in ENTITIES):
        path = qualify_path(spark, f"{data_dir}/{spec.name}.parquet")
        schema = spec.frame(spark).schema
        spark.catalog.createTable(f"{namespace}.{spec.name}", path, "parquet", schema)
    return CATALOG_PREFIX + namespace

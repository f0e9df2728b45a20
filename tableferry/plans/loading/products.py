"""Migration of products, suppliers and order lines."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.operators.constraints import ConstraintError
from tableferry.operators.disposition import DUPLICATE_KEY, NULL_KEY, ORPHAN
from tableferry.operators.metrics import union_with_labels
from tableferry.operators.relations import audit_relation, load_relation
from tableferry.plans.sales import RELATIONS
from tableferry.plans.warehouse import Warehouse
from tableferry.session import run_concurrently
from tableferry.sources.table import create_table, scan_table
from tableferry.sources.workspace import materialize, new_output_path

_REJECT_REASONS = (NULL_KEY, ORPHAN, DUPLICATE_KEY)
_FAILURE_METRICS = ("bad_keys", "bad_references", "unaccounted_rows")


def migrate_product_sales(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    load_date: datetime | None = None,
) -> DataFrame:
    """Load five related tables into empty targets in dependency order and reconcile row counts.

    Children of a rejected parent row are rejected as orphans. Valid rows go to ``loaded_<name>``
    and rejected rows to ``skipped_<name>``. An independent audit of the output is written under
    ``validation``, and ``ConstraintError`` is raised if it finds a violation.
    """
    warehouse = Warehouse(spark, target_dir or new_output_path(spark, "warehouse"))
    location, load_date = warehouse.folder, load_date or datetime.now(timezone.utc)
    specs = [
        spec for relation in RELATIONS for spec in (relation.target, relation.rejects)
    ]
    run_concurrently(
        spark, *(partial(create_table, spark, location, spec, True) for spec in specs)
    )
    for depth in sorted({relation.depth for relation in RELATIONS}):
        load_tasks = (
            partial(
                load_relation,
                scan_table(spark, data_dir, r.source),
                r,
                location,
                load_date,
            )
            for r in RELATIONS
            if r.depth == depth
        )
        run_concurrently(spark, *load_tasks)

    rejects_by_table = {
        r.source.name: warehouse.table(r.rejects).read() for r in RELATIONS
    }
    count_exprs = [
        F.count_if(F.col("disposition") == reason).alias(reason)
        for reason in _REJECT_REASONS
    ]
    reject_counts_df = union_with_labels(
        "table_name",
        {name: df.agg(*count_exprs) for name, df in rejects_by_table.items()},
    )
    inserted_count = (F.col("source_count") - F.col("skipped_count")).alias("inserted")
    counts_df = _validate(warehouse, data_dir).join(reject_counts_df, "table_name")
    return counts_df.select(
        "table_name", "source_count", *_REJECT_REASONS, inserted_count, "target_count"
    )


def _validate(warehouse: Warehouse, data_dir: str) -> DataFrame:
    spark = warehouse.spark
    relations_by_name = {relation.source.name: relation for relation in RELATIONS}
    audits = {
        name: audit_relation(scan_table(spark, data_dir, r.source), r, warehouse.folder)
        for name, r in relations_by_name.items()
    }
    path = new_output_path(spark, "validation", warehouse.reports_dir)
    report_df = materialize(union_with_labels("table_name", audits), path)
    for audit in report_df.collect():
        if violations := {
            name: audit[name] for name in _FAILURE_METRICS if audit[name]
        }:
            raise ConstraintError(
                relations_by_name[audit.table_name].target, violations
            )
    return report_df

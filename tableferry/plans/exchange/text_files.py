"""Export and ingest legacy data as CSV files."""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tableferry.operators.metrics import union_with_labels, aggregate_per_column, total
from tableferry.operators.reconciliation import checksum
from tableferry.plans.retail import ENTITIES, LEGACY_ORDERS, ORDER_EXPORT
from tableferry.session import run_concurrently
from tableferry.sources.delimited import parse_lines, read_delimited, write_delimited
from tableferry.sources.spec import TableSpec
from tableferry.sources.table import scan_table
from tableferry.sources.workspace import materialize, new_output_path, write_reports


class RoundTripError(RuntimeError):
    """Raised when exported files do not match their source rows when read back."""


def stage_legacy_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export both source tables as delimited files, read them back and verify their checksums.

    Each table gets a data directory and a manifest under ``<output_dir>/legacy_extract``.
    Returns the manifests, which consumers can use to validate their own import.
    """
    folder = new_output_path(spark, "legacy_extract", output_dir)
    export_tasks = {
        spec.name: partial(
            _export_table, scan_table(spark, data_dir, spec), spec, folder
        )
        for spec in (entity.source for entity in ENTITIES)
    }
    manifests = run_concurrently(spark, *export_tasks.values())
    return union_with_labels(
        "table_name", dict(zip(export_tasks, manifests, strict=True))
    )


def ingest_order_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest exported order files, keeping valid lines uncleansed and quarantining malformed ones.

    Writes three outputs under ``<output_dir>/order_export``: ``legacy_orders.parquet`` (usable as
    a load source), ``quarantine`` and ``lines`` (each line's parse outcome, also returned).
    """
    folder = new_output_path(spark, "order_export", output_dir)
    parsed = parse_lines(
        scan_table(spark, data_dir, ORDER_EXPORT), "line_text", LEGACY_ORDERS
    )
    is_malformed = F.col("outcome") == "malformed"
    lines = materialize(
        parsed.withColumn("line_text", F.when(is_malformed, F.col("line_text"))),
        f"{folder}/lines",
    )
    orders = lines.filter(F.col("outcome") == "parsed").select(LEGACY_ORDERS.columns)
    quarantine = lines.filter(is_malformed).select(ORDER_EXPORT.columns)
    write_reports(
        spark, {"legacy_orders.parquet": orders, "quarantine": quarantine}, folder
    )
    return lines.drop("line_text")


def _export_table(rows: DataFrame, spec: TableSpec, folder: str) -> DataFrame:
    path = f"{folder}/{spec.name}"
    observation = Observation()
    checksum_expr = checksum(spec.columns)
    write_delimited(rows.observe(observation, checksum_expr.alias("checksum")), path)

    def build_column_metrics(name: str) -> dict[str, Column]:
        length = F.length(F.col(name).cast("string"))
        return {
            "row_count": F.count("*"),
            "null_count": F.count_if(F.isnull(name)),
            "empty_count": F.count_if(length == 0),
            "character_count": total(length),
            "checksum": checksum_expr,
        }

    exported_df = read_delimited(rows.sparkSession, path, spec)
    manifest = materialize(
        aggregate_per_column(exported_df, spec.columns, build_column_metrics),
        f"{path}_manifest",
    )
    if manifest.first().checksum != observation.get["checksum"]:
        raise RoundTripError(f"the files in {path} differ from {spec.name}")
    return manifest.drop("checksum")

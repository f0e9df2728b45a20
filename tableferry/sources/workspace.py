"""Working storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tableferry.session import run_concurrently, settings_applied
from tableferry.sources.folders import temporary_folder, unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_INTERMEDIATES_SETTING = "spark.tableferry.intermediates.dir"

# Repeated keys compress so well that millions of rows would fit in one row group, read by one task.
_ROWS_PER_GROUP = 500_000


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder. A cluster without one is refused,
    because files on one machine's disk cannot be read by the others.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tableferry-"))
    return sc.getCheckpointDir()


def new_output_path(
    spark: SparkSession, label: str, parent_dir: str | None = None
) -> str:
    """Return a unique output path under ``parent_dir``, which defaults to the shared directory."""
    return f"{parent_dir or get_shared_folder(spark)}/{label}/{unique_name()}"


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a temporary directory in shared storage that is deleted on exit."""
    return temporary_folder(spark, f"{get_shared_folder(spark)}/scratch")


@contextmanager
def freeing_intermediates(spark: SparkSession) -> Iterator[None]:
    """Store the session's intermediate results in a scratch directory that is deleted on exit.

    DataFrames returned by jobs may depend on these results, so write or collect them inside the
    block. Tables, reports, models and dry-run outputs are retained. Jobs in other threads need
    their own session.
    """
    with scratch_folder(spark) as scratch_dir, settings_applied(
        spark, {_INTERMEDIATES_SETTING: scratch_dir}
    ):
        yield


def materialize(
    rows: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rows`` once by writing them to a new Parquet path and reading them back.

    This truncates the lineage and, unlike caching, survives executor loss.
    """
    spark = rows.sparkSession
    path = path or new_output_path(
        spark, "intermediate", spark.conf.get(_INTERMEDIATES_SETTING, None)
    )
    writer = rows.write.option("parquet.block.row.count.limit", _ROWS_PER_GROUP)
    writer.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a scratch directory that is deleted on exit."""
    with scratch_folder(rows.sparkSession) as scratch_dir:
        yield materialize(rows, f"{scratch_dir}/rows")


def write_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write the reports concurrently to new ``<output_dir>/<name>`` paths and read them back."""
    write_actions = [
        partial(materialize, df, f"{output_dir}/{name}") for name, df in reports.items()
    ]
    return dict(zip(reports, run_concurrently(spark, *write_actions), strict=True))

"""Landing tables for incoming refreshes, and the streams that read them.

Each refresh is written as one table batch, so its files become visible atomically. A stream reads
everything that has landed since its last trigger, so micro-batches contain only complete refreshes.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tableferry.operators.refreshes import refresh_batch_column, refresh_batch_name
from tableferry.session import run_concurrently
from tableferry.sources.spec import TableSpec
from tableferry.sources.table import BATCH_COLUMN, Table, scan_table

# Processing a backlog in a few large micro-batches is cheaper than running one per refresh.
REFRESHES_PER_TRIGGER = 4


def open_landing_table(spark: SparkSession, folder: str, spec: TableSpec) -> Table:
    """Open the landing table that receives refreshes for the jobs in ``folder``."""
    return Table(spark, f"{folder}/landing", spec)


def land_refresh(landing_table: Table, df: DataFrame, refresh_date: date) -> None:
    """Append a complete refresh to the landing table. Redelivering the same date is a no-op."""
    refresh_df = df.withColumn("refresh_date", F.lit(refresh_date))
    landing_table.append(refresh_df, refresh_batch_name(refresh_date))


def read_stream(landing_table: Table) -> DataFrame:
    """Read the landing table as a stream, using its declared schema."""
    reader = landing_table.spark.readStream.schema(landing_table.spec.schema)
    # By default Spark ignores files much older than the newest, but a refresh may be published late.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{landing_table.current_path}/{BATCH_COLUMN}=*"
    )


def for_each_trigger(
    stream: DataFrame, folder: str, job: str, apply: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls ``apply`` with each micro-batch and epoch, checkpointed in ``folder``."""
    writer = stream.writeStream.option(
        "checkpointLocation", f"{folder}/checkpoints/{job}"
    )
    return writer.foreachBatch(apply)


def run_available_now(job: DataStreamWriter) -> None:
    """Run a job from its checkpoint until all available data has been processed."""
    job.trigger(availableNow=True).start().awaitTermination()


def replay_refreshes(
    data_dir: str,
    landing_tables: Sequence[Table],
    job: DataStreamWriter,
    refreshes_per_trigger: int,
) -> None:
    """Replay the refreshes in ``data_dir`` in groups, oldest first, running ``job`` after each."""
    spark = landing_tables[0].spark
    with ExitStack() as stack:
        drafts = [stack.enter_context(table.draft()) for table in landing_tables]
        source_dfs = (
            scan_table(spark, data_dir, table.spec) for table in landing_tables
        )
        write_tasks = (
            partial(draft.write, df, refresh_batch_column())
            for draft, df in zip(drafts, source_dfs)
        )
        run_concurrently(spark, *write_tasks)
        batch_names = sorted({name for draft in drafts for name in draft.batches()})
        for start in range(0, len(batch_names), refreshes_per_trigger):
            for name in batch_names[start : start + refreshes_per_trigger]:
                for draft in drafts:
                    draft.publish(name)
            run_available_now(job)

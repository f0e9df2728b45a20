"""Table size estimates that don't require running a Spark job."""

import re
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from tableferry.sources.folders import file_size

# Above this many files, fetching each file's size would be slower than running a Spark job.
_MAX_BROADCAST_FILES = 64


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if it is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", setting).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` reads a few files whose total size fits the broadcast threshold."""
    spark, files = df.sparkSession, df.inputFiles()
    threshold = broadcast_limit(spark)
    sizes = (file_size(spark, file) for file in files)
    return 0 < len(files) <= _MAX_BROADCAST_FILES and all(
        total <= threshold for total in accumulate(sizes)
    )

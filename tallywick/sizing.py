"""DataFrame size estimation and session parallelism."""

from pyspark.sql import DataFrame, SparkSession

_MIN_BYTES_PER_CORE = 32 * 2**20


def parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a stored table."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def repartition_small_input(
    df: DataFrame, *cols: str, bytes_per_core: int = _MIN_BYTES_PER_CORE
) -> DataFrame:
    """Repartition a small input across all cores, by `cols` if given, before expensive work.

    Spark sizes tasks by bytes and cannot split a row group, so small inputs get few tasks. Larger
    inputs already have enough parallelism and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimated_bytes(df) < cores * bytes_per_core
    return df.repartition(cores, *cols) if is_small else df

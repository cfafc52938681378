"""Scratch space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Intermediate results kept here outlive any executor. Every folder gets a new random name, and
these folders are the only ones that the library ever removes.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallywick.session import session_settings
from tallywick.sources.folders import Folder, hadoop_path

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_scratch_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> str:
    """Create an empty shared folder, under `parent` if given, that is deleted when Spark exits."""
    path = f"{parent or _shared_root(spark)}/tallywick-{label}-{uuid4().hex}"
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.mkdirs(jvm_path)
    file_system.deleteOnExit(jvm_path)
    return path


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, name: str
) -> str:
    """Return the path for output `name` under `output_dir`, defaulting to a new scratch folder."""
    return f"{output_dir or create_scratch_folder(spark, 'output')}/{name}"


@contextmanager
def temporary_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> Iterator[str]:
    """Yield an empty shared folder and delete it when the `with` block exits."""
    path = create_scratch_folder(spark, label, parent)
    try:
        yield path
    finally:
        file_system, jvm_path = hadoop_path(spark, path)
        file_system.delete(jvm_path, True)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `df` to a scratch table, under `folder` if given, and read it back.

    This truncates lineage like `checkpoint()`. It also gives the optimizer accurate size
    statistics, enables column pruning downstream, and cleans up the shuffle files of `df`.
    """
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark, 'step')}/{uuid4().hex}"
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize `df` bucketed by `key`, so that joins on that key need not shuffle it again.

    Spark supports bucketing only through the catalog, so the table is registered until this
    function returns. It is an external table, so dropping it leaves its files in place.
    """
    spark = df.sparkSession
    name = f"tallywick_{uuid4().hex}"
    path = f"{create_scratch_folder(spark, 'step')}/{name}"
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        writer = df.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
        writer.saveAsTable(name, format="parquet", path=path)
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def materialize_with_count(
    df: DataFrame, condition: Column, folder: str | None = None
) -> tuple[DataFrame, int]:
    """Materialize `df` and count the rows matching `condition` in the same pass."""
    observation = Observation()
    table = materialize(
        df.observe(observation, F.count_if(condition).alias("matches")), folder
    )
    return table, observation.get["matches"]


def split_in_one_pass(df: DataFrame, part_no: Column, folder: str) -> list[str]:
    """Write `df` partitioned by `part_no` without a shuffle; return the paths in numeric order."""
    path = f"{folder}/{uuid4().hex}"
    df.withColumn("part_no", part_no).write.partitionBy("part_no").parquet(path)
    names = Folder(df.sparkSession, path).names()
    return [
        f"{path}/{name}"
        for name in sorted(names, key=lambda name: int(name.split("=")[1]))
    ]


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_scratch_root()


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="tallywick-")

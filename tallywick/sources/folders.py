"""Folder operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


@dataclass(frozen=True)
class Folder:
    """File system operations that DataFrame readers and writers do not provide."""

    spark: SparkSession
    path: str

    def create(self) -> None:
        file_system, jvm_path = hadoop_path(self.spark, self.path)
        file_system.mkdirs(jvm_path)

    def has(self, name: str) -> bool:
        file_system, jvm_path = hadoop_path(self.spark, f"{self.path}/{name}")
        return file_system.exists(jvm_path)

    def names(self) -> list[str]:
        """Return the sorted names of all non-hidden entries."""
        file_system, jvm_path = hadoop_path(self.spark, self.path)
        names = (
            entry.getPath().getName() for entry in file_system.listStatus(jvm_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        file_system, jvm_path = hadoop_path(self.spark, f"{self.path}/{name}")
        stream = file_system.open(jvm_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a staging file and renaming it."""
        staging_path = f"{self.path}/_{uuid4().hex}"
        file_system, jvm_path = hadoop_path(self.spark, staging_path)
        stream = file_system.create(jvm_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move_in(staging_path, name)

    def move_in(self, source: str, name: str) -> None:
        """Move `source` into this folder as `name`, which must not already exist."""
        file_system, target_path = hadoop_path(self.spark, f"{self.path}/{name}")
        _, source_path = hadoop_path(self.spark, source)
        if file_system.exists(target_path):
            raise FileExistsError(f"{self.path}/{name}")
        if not file_system.rename(source_path, target_path):
            raise OSError(f"Could not move {source} to {self.path}/{name}")

    def set_aside(self, name: str, destination: str) -> None:
        """Archive an entry by moving it into the `destination` folder under a unique name."""
        archive = Folder(self.spark, destination)
        archive.create()
        archive.move_in(
            f"{self.path}/{name}", f"{name.replace('/', '-')}-{uuid4().hex}"
        )

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Yield a staging path that replaces `name` if the `with` block succeeds.

        The previous version is archived under `_replaced`. Failed writes remain under `_drafts`.
        """
        staging_path = f"{self.path}/_drafts/{uuid4().hex}"
        yield staging_path
        if self.has(name):
            self.set_aside(name, f"{self.path}/_replaced")
        self.move_in(staging_path, name)

"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from playledger.runtime import run_in_parallel, new_scratch_path

# Small row groups let all cores read in parallel, even if only a few tasks wrote the files.
_SPOOL_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 4 * 1024 * 1024}


class Folder:
    """A folder on the file system resolved from its path: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted names in subfolder ``name``, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        statuses = self._system.listStatus(self._child(name))
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        target_path = self._child(name)
        temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")


@contextmanager
def spooled(*dfs: DataFrame) -> Iterator[list[DataFrame]]:
    """Materialize DataFrames as Parquet in a new scratch folder that is deleted on exit.

    Unlike a cache, the Parquet files compress strings and arrays and are read column by column.
    """
    spark = dfs[0].sparkSession
    scratch = Folder(spark, new_scratch_path(spark, "spool"))

    def write_and_reload(index: int) -> DataFrame:
        df, path = dfs[index], f"{scratch.path}/{index}"
        df.write.options(**_SPOOL_WRITE_OPTIONS).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield run_in_parallel(spark, write_and_reload, range(len(dfs)))
    finally:
        scratch._system.delete(scratch._new_path(scratch.path), True)

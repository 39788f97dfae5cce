"""Cutting long lineages: write once to the shared checkpoint folder, read back.

A reliable ``checkpoint(eager=True)`` runs its plan twice (once to count, once
to write the checkpoint files) unless the data is cached first. Writing a
Parquet table into the folder named by ``spark.checkpoint.dir`` runs the plan
once, survives lost executors (the files are on shared storage) and reads
back column-pruned. Where partition order matters (a global sort), use
``checkpoint_sorted`` instead, which caches before checkpointing.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from supplymart.session import checkpoint_root


def hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, of whatever kind the checkpoint folder is."""
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(context._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; a storage fault raises instead of passing for "no"."""
    target, files = hadoop_path(spark, path)
    return files.exists(target)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders inside a folder; none if it doesn't exist."""
    target, files = hadoop_path(spark, path)
    return [f.getPath().getName() for f in files.listStatus(target) if f.isDirectory()] if files.exists(target) else []


class Scratch:
    """Intermediate tables of one job, each in a new folder under the checkpoint folder.

    ``release`` deletes a table that no later step reads. Tables that are never
    released go when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark, self._paths = spark, {}

    def write(self, df: DataFrame, label: str = "scratch") -> DataFrame:
        path = f"{checkpoint_root(self._spark)}/supplymart-tables/{label}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        target, files = hadoop_path(self._spark, path)
        files.deleteOnExit(target)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = (table, path)
        return table

    def release(self, *tables: DataFrame) -> None:
        for table in tables:
            _, path = self._paths.pop(id(table))
            target, files = hadoop_path(self._spark, path)
            files.delete(target, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once into a table in the shared checkpoint folder and read it back."""
    return Scratch(df.sparkSession).write(df, label)


def checkpoint_sorted(df: DataFrame) -> DataFrame:
    """Reliable checkpoint that keeps partitions and their order, computing the plan once."""
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out

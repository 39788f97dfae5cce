"""Small records that say which files of a table count.

Data files are written to new folders that no reader knows yet. One record then
makes them count, all at once: it is written under a temporary name and
renamed. Writers never wait for each other. Records are numbered, and two that
get the same number are ordered by their names, alike for every reader.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

from supplymart.functions.lineage import hadoop_path


class CommitLog:
    """The records under one folder, on any file system that Spark reads."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._path, self._files = hadoop_path(spark, folder)

    def _names(self) -> list[str]:
        """Names of all records, the newest first."""
        if not self._files.exists(self._path):
            return []
        names = [f.getPath().getName() for f in self._files.listStatus(self._path)]
        return sorted((n for n in names if n.endswith(".json")), reverse=True)

    def newest_first(self) -> Iterator[dict]:
        """Records as they were when the first one is asked for, the newest first."""
        to_string = self._spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString
        for name in self._names():
            stream = self._files.open(hadoop_path(self._spark, f"{self._folder}/{name}")[0])
            try:
                yield json.loads(to_string(stream, "UTF-8"))
            finally:
                stream.close()

    def add(self, record: dict) -> None:
        """Add a record behind all that are there; readers see it whole or not at all."""
        name = uuid.uuid4().hex
        written, _ = hadoop_path(self._spark, f"{self._folder}/_{name}")
        stream = self._files.create(written, False)
        stream.write(bytearray(json.dumps(record).encode()))
        stream.close()
        names = self._names()
        number = int(names[0].split("-")[0]) + 1 if names else 1
        final, _ = hadoop_path(self._spark, f"{self._folder}/{number:012d}-{name}.json")
        if not self._files.rename(written, final):
            raise OSError(f"could not add a record to {self._folder}")

"""Mart storage: write, publish and read back tables.

Every build writes its tables to new Parquet folders under an output root and
publishes them together, with one record. Until then readers see the tables of
earlier builds; a table that a reader has opened stays as it was. Builds may
overlap or stop at any point without harming each other, and a rerun needs no
cleanup. Row counts are read back from the written files (a metadata-only count
over Parquet footers).

Versions that later builds replaced stay on disk, since readers may still use
them. ``superseded_marts`` lists them for whoever looks after the storage.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from supplymart.functions.lineage import hadoop_path
from supplymart.session import output_root, source_tag
from supplymart.sources.commit_log import CommitLog

log = logging.getLogger("supplymart")


def mart_root(spark: SparkSession, base_dir: str) -> str:
    """Output folder for the marts built from one source folder."""
    return f"{output_root(spark)}/{source_tag(base_dir)}"


def _log(spark: SparkSession, root: str) -> CommitLog:
    return CommitLog(spark, f"{root}/_versions")


class MartBuild:
    """Tables that are written one by one and published together.

    As a context manager it publishes at the end, or deletes what it wrote if the
    build fails.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root, self._version = spark, root, uuid.uuid4().hex
        self._tables: dict[str, str] = {}

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
              range_keys: list[str] | None = None) -> int:
        """Write this build's version of mart ``name``; return its rows.

        With ``partition_by`` the mart is written in one folder per value, so
        filters on those columns prune whole folders. ``range_keys`` (the partition
        columns followed by a unique key) range-partition the rows first: each
        task writes few folders, and a value holding a large share of the rows is
        still split across tasks by the unique key.
        """
        if range_keys:
            df = df.repartitionByRange(*range_keys)
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        self._tables[name] = f"{name}/{self._version}"
        writer.parquet(f"{self._root}/{self._tables[name]}")
        rows = self.read(name).count()
        log.info("wrote %s: %d rows", name, rows)
        return rows

    def read(self, name: str) -> DataFrame:
        """A table that this build wrote, published or not."""
        return self._spark.read.parquet(f"{self._root}/{self._tables[name]}")

    def publish(self) -> None:
        _log(self._spark, self._root).add({"tables": self._tables})

    def __enter__(self) -> MartBuild:
        return self

    def __exit__(self, failed, *_) -> None:
        if not failed:
            return self.publish()
        for folder in self._tables.values():
            path, files = hadoop_path(self._spark, f"{self._root}/{folder}")
            files.delete(path, True)


def read_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The published version of a mart."""
    for record in _log(spark, root).newest_first():
        if name in record["tables"]:
            return spark.read.parquet(f"{root}/{record['tables'][name]}")
    raise FileNotFoundError(f"no version of {name} is published under {root}")


def superseded_marts(spark: SparkSession, root: str) -> list[str]:
    """Folders of published versions that later ones replaced, the newest first."""
    current, old = set(), []
    for record in _log(spark, root).newest_first():
        old += [f"{root}/{folder}" for name, folder in record["tables"].items() if name in current]
        current |= record["tables"].keys()
    return old


def register_views(views: dict[str, DataFrame]) -> None:
    """Publish DataFrames as temporary views for parameterised SQL (``spark.sql(q, args=…)``)."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    """The ``(table_name, row_count)`` report of a build (one row per table written)."""
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def report_checks(checks: DataFrame, stage: str) -> list:
    """Log a check report (a few rows per check); warnings never stop a build."""
    rows = checks.collect()
    for r in rows:
        level = logging.WARNING if r["warn"] else logging.INFO
        log.log(level, "%s check %s[%s]: %s of %s failed (rate %s)", stage, r["check"], r["group"],
                r["failed"], r["total"], r["rate"])
    return rows

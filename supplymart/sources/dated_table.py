"""A stored table whose dates are replaced one range at a time."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.functions.lineage import hadoop_path
from supplymart.sources.commit_log import CommitLog

# A half-open range of ISO dates; None leaves an end open.
Range = tuple[str | None, str | None]
_FIRST, _END = "0001-01-01", "9999-12-31"


def newest_ranges(runs: list[tuple[str, str, str]]) -> list[tuple[str, str, str]]:
    """Which dates each run still decides: (run, start, end), given all runs from the newest on."""
    live, newer = [], []
    for run, start, end in runs:
        pieces = [(start, end)]
        for low, high in newer:
            pieces = [(a, b) for x, y in pieces for a, b in ((x, min(y, low)), (max(x, high), y)) if a < b]
        live += [(run, a, b) for a, b in pieces]
        newer.append((start, end))
    return live


class DatedTable:
    """Rows by date, each date as the latest run over it wrote them.

    A run writes its dates to a new folder and then adds one record with its range.
    A reader takes each date from the newest run whose range holds it, so a run
    also removes the dates of its range that it found no rows for. A run that stops
    early leaves the table as it was.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, date: str):
        self._spark, self._folder, self._schema, self._date = spark, folder, schema, date
        self._log = CommitLog(spark, f"{folder}/_runs")

    def replace(self, rows: DataFrame, between: Range) -> None:
        """Make ``rows`` all that the table holds of the dates ``between``. All of them must lie in it."""
        start, end = between[0] or _FIRST, between[1] or _END
        run = uuid.uuid4().hex
        folder = f"{self._folder}/run={run}"
        # Sorted by date, so that a filter on dates skips most of a file.
        rows.repartitionByRange(self._date, F.xxhash64(*rows.columns)).sortWithinPartitions(self._date).write.parquet(folder)
        date = F.col(self._date)
        inside = F.coalesce((date >= F.lit(start).cast("date")) & (date < F.lit(end).cast("date")), F.lit(False))
        if self._spark.read.schema(rows.schema).parquet(folder).filter(~inside).take(1):
            path, files = hadoop_path(self._spark, folder)
            files.delete(path, True)
            raise ValueError(f"some rows lie outside the dates {between}")
        self._log.add({"run": run, "start": start, "end": end})

    def read(self) -> DataFrame:
        live = newest_ranges([(r["run"], r["start"], r["end"]) for r in self._log.newest_first()])
        if not live:
            return self._spark.createDataFrame([], self._schema)
        folders = sorted({f"{self._folder}/run={run}" for run, _, _ in live})
        rows = self._spark.read.schema(f"{self._schema}, run string").option("basePath", self._folder).parquet(*folders)
        # A few rows per run, however large the table is.
        ranges = self._spark.createDataFrame(live, "run string, _start string, _end string").select(
            "run", F.col("_start").cast("date").alias("_start"), F.col("_end").cast("date").alias("_end"))
        date = F.col(self._date)
        decided = (rows["run"] == ranges["run"]) & (date >= F.col("_start")) & (date < F.col("_end"))
        return rows.join(F.broadcast(ranges), decided, "left_semi").drop("run")

"""Ordering helpers: top-n with a rank, and a distributed global rank.

``top_n`` relies on Spark's ``TakeOrderedAndProject`` (each partition keeps its
best n rows), so only n rows per partition ever reach the final task.
``global_rank`` numbers every row of a large result without moving the data
into one partition: the rows are range-partitioned by the sort, each partition
counts its rows, a tiny table of per-partition offsets is broadcast, and each
row's rank is its partition's offset plus its position inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplymart.functions.lineage import checkpoint_sorted


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` (which must end in a unique key), ranked 1..n."""
    head = df.orderBy(*order).limit(n)
    # The window below sees at most n rows: the limit has already been applied.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1..N in ``order`` (which must end in a unique key)."""
    # Materialise the sorted rows once so that partition ids and in-partition
    # positions are computed a single time; the checkpoint goes to the shared
    # checkpoint folder, keeps the partitions in sort order and cuts the lineage.
    ordered = checkpoint_sorted(df.orderBy(*order)
                                .withColumn("_part", F.spark_partition_id())
                                .withColumn("_row", F.monotonically_increasing_id()))
    # monotonically_increasing_id keeps the partition id in the upper 31 bits
    # and the position inside the partition in the lower 33.
    position = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count, not by the data.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_part", "_offset")
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, (F.col("_offset") + position + 1).cast("bigint"))
            .drop("_part", "_row", "_offset"))

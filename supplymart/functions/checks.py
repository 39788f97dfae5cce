"""Data-quality report rows.

Every check returns rows of ``(check, group, failed, total, rate, warn)`` so
that all checks union into one report table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart.functions.arith import ratio

CHECK_COLUMNS = ["check", "group", "failed", "total", "rate", "warn"]


def check_row(check: str, group: Column | str, failed: Column, total: Column,
              warn: Column | None = None, rate: Column | None = None) -> list[Column]:
    """Columns of one report row; ``warn`` defaults to any failure."""
    group_col = F.lit(group) if isinstance(group, str) else group
    rate_col = ratio(failed, total) if rate is None else rate
    warn_col = (failed > 0) if warn is None else warn
    return [
        F.lit(check).alias("check"),
        group_col.cast("string").alias("group"),
        failed.cast("bigint").alias("failed"),
        total.cast("bigint").alias("total"),
        rate_col.cast("double").alias("rate"),
        F.coalesce(warn_col, F.lit(False)).alias("warn"),
    ]


def null_label(col: Column) -> Column:
    """Group label of a value: the value itself, or the text ``null``."""
    return F.coalesce(col.cast("string"), F.lit("null"))


def union_checks(*frames: DataFrame) -> DataFrame:
    out = frames[0].select(*CHECK_COLUMNS)
    for frame in frames[1:]:
        out = out.unionByName(frame.select(*CHECK_COLUMNS))
    return out

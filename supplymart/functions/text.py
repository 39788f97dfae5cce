"""String helpers: Unicode-aware trimming and HTML text extraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading or trailing white space of any kind, including the no-break space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def unicode_trim(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim removes only spaces)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def nullif_empty(col: Column) -> Column:
    return F.when(col != "", col)


def prefix_lengths(values: DataFrame, column: str) -> list[int]:
    """Distinct lengths of the values in ``column``: a handful of small integers.

    The list is bounded by the longest value, not by the number of rows, so it
    is safe to bring to the driver and use as a literal.
    """
    return sorted(r[0] for r in values.select(F.length(column).alias("n")).distinct().collect()
                  if r[0] is not None)


def explode_prefixes(df: DataFrame, text: str, lengths: list[int], out: str) -> DataFrame:
    """One row per prefix of ``text`` whose length is in ``lengths`` (and fits the text)."""
    if not lengths:
        return df.withColumn(out, F.lit(None).cast("string")).limit(0)
    n = F.explode(F.array(*[F.lit(x) for x in lengths])).alias("_prefix_len")
    return (df.select("*", n).filter(F.col("_prefix_len") <= F.length(text))
            .withColumn(out, F.substring(text, 1, F.col("_prefix_len"))).drop("_prefix_len"))

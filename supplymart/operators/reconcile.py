"""Reconciliation analyses: outlet collisions, order totals, extract completeness,
return signs and table profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplymart.functions.arith import money, ratio

# Orders whose header differs from the sum of their lines by at least this much (INR).
ORDER_TOTAL_TOLERANCE = 1


def outlet_collisions(active: DataFrame) -> DataFrame:
    """Groups of active outlets sharing name and city, or a tax number.

    For each group: outlet count, distinct tax numbers, phones and coordinate
    pairs, and whether all three are distinct for every outlet.
    """
    coords = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
                    F.struct("latitude", "longitude"))
    measures = [F.count(F.lit(1)).alias("outlet_count"),
                F.count_distinct("gst_number").alias("distinct_gst"),
                F.count_distinct("phone").alias("distinct_phone"),
                F.count_distinct(coords).alias("distinct_coordinates")]
    by_name = (active.filter(F.col("outlet_name").isNotNull() & F.col("city_clean").isNotNull())
               .groupBy("outlet_name", "city_clean").agg(*measures)
               .select(F.lit("name_city").alias("kind"), "outlet_name", "city_clean",
                       F.lit(None).cast("string").alias("gst_number"), "outlet_count", "distinct_gst",
                       "distinct_phone", "distinct_coordinates"))
    by_gst = (active.filter(F.col("gst_number").isNotNull())
              .groupBy("gst_number").agg(*measures)
              .select(F.lit("gst").alias("kind"), F.lit(None).cast("string").alias("outlet_name"),
                      F.lit(None).cast("string").alias("city_clean"), "gst_number", "outlet_count",
                      "distinct_gst", "distinct_phone", "distinct_coordinates"))
    n = F.col("outlet_count")
    return (by_name.unionByName(by_gst).filter(n >= 2)
            .withColumn("all_differ", (F.col("distinct_gst") == n) & (F.col("distinct_phone") == n)
                        & (F.col("distinct_coordinates") == n)))


def reconcile_order_totals(orders: DataFrame, lines: DataFrame,
                           tolerance: float = ORDER_TOTAL_TOLERANCE) -> DataFrame:
    """Orders whose header value differs from the sum of their line values by ``tolerance`` or more."""
    per_order = lines.groupBy("order_id").agg(F.sum("line_value_inr").alias("_lines"))
    return (orders.filter(F.col("order_value_gross_inr").isNotNull())
            .select("order_id", "order_value_gross_inr")
            .join(per_order, "order_id", "left")
            .withColumn("line_value_total_inr", money(F.coalesce(F.col("_lines"), F.lit(0))))
            .withColumn("difference_inr",
                        money(F.col("order_value_gross_inr") - F.col("line_value_total_inr")))
            .filter(F.abs("difference_inr") >= tolerance)
            .select("order_id", "order_value_gross_inr", "line_value_total_inr", "difference_inr"))


def period_completeness(orders: DataFrame) -> DataFrame:
    """Daily order counts against the mean of the same ISO weekday over the calendar.

    The calendar spans every day from the first to the last order date, so
    days without orders count as 0.
    """
    daily = orders.groupBy("order_date").agg(F.count(F.lit(1)).alias("orders"))
    calendar = (orders.agg(F.min("order_date").alias("_lo"), F.max("order_date").alias("_hi"))
                .filter(F.col("_lo").isNotNull())
                .select(F.explode(F.sequence("_lo", "_hi")).alias("order_date")))
    iso_weekday = ((F.dayofweek("order_date") + 5) % 7 + 1).cast("int")
    days = (calendar.join(daily, "order_date", "left")
            .withColumn("orders", F.coalesce(F.col("orders"), F.lit(0)).cast("bigint"))
            .withColumn("weekday", iso_weekday))
    # One row per calendar day: the window spans the calendar, not the facts.
    mean = F.avg("orders").over(Window.partitionBy("weekday"))
    return (days.withColumn("weekday_mean", mean)
            .withColumn("ratio_to_weekday_mean", ratio(F.col("orders"), F.col("weekday_mean")))
            .select("order_date", "weekday", "orders", "weekday_mean", "ratio_to_weekday_mean"))


def return_sign_profile(returns: DataFrame) -> DataFrame:
    """Share of negative quantities by return reason and by disposition (null is a value)."""
    sets = (returns.groupingSets([["return_reason_code"], ["disposition"]],
                                 "return_reason_code", "disposition")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("return_qty") < 0).alias("negative_rows"),
                 F.grouping_id().alias("_gid")))
    # grouping_id: 1 when grouped by reason (disposition rolled up), 2 when by disposition.
    return sets.select(
        F.when(F.col("_gid") == 1, F.lit("reason")).otherwise(F.lit("disposition")).alias("dimension"),
        F.when(F.col("_gid") == 1, F.col("return_reason_code")).otherwise(F.col("disposition"))
        .alias("value"),
        "rows", "negative_rows",
        ratio(F.col("negative_rows"), F.col("rows")).alias("negative_share"))


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Row, null and distinct counts for every column of one table.

    Each value becomes a narrow pair of its column's number and a 128-bit digest,
    whatever its type and length; equal pairs are counted together before they are
    shuffled, and the counts per column follow from the distinct pairs.
    """
    value = lambda i, c: F.struct(F.lit(i).alias("i"), F.when(c.isNotNull(), F.xxhash64(F.lit(1), c)).alias("a"),
                                  F.when(c.isNotNull(), F.xxhash64(F.lit(2), c)).alias("b"))
    values = df.select(F.inline(F.array(*[value(i, F.col(f"`{c}`")) for i, c in enumerate(df.columns)])))
    known = F.col("a").isNotNull()
    found = (values.groupBy("i", "a", "b").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("i").agg(F.sum("n").alias("rows"), F.sum(F.when(~known, F.col("n"))).alias("nulls"),
                               F.count_if(known).alias("distinct_count")))
    # An empty table has no values, but its columns are reported all the same.
    columns = df.sparkSession.createDataFrame(list(enumerate(df.columns)), "i int, column_name string")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return columns.join(found, "i", "left").select(
        F.lit(name).alias("table_name"), "column_name", count("rows").alias("row_count"),
        count("nulls").alias("null_count"), count("distinct_count"))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles of several tables, one row per (table, column)."""
    frames = [profile_table(name, df) for name, df in tables.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out

"""Data-quality checks of the core build, as report rows.

Each check returns ``(check, group, failed, total, rate, warn)`` rows (see
``functions.checks``). Checks never raise: a warning is a value in the
report, and the build goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplymart.functions.checks import check_row, null_label, union_checks
from supplymart.functions.arith import ratio
from supplymart.operators.cleaning import delivery_actual_arrival, order_created_at

# Warn when more than this share of lines cannot be converted to eaches.
UNIT_FAILURE_SHARE = 0.001
# Warn when more than this share of priced rows finds no price window.
PRICE_WINDOW_MISSING_SHARE = 0.01


def check_outlets(active: DataFrame) -> DataFrame:
    """Test outlets (informational) and repeated codes among active outlets."""
    total = F.count(F.lit(1))
    tests = active.agg(*check_row("test_outlets", "all", F.count_if(F.col("is_test")), total,
                                  warn=F.lit(False)))
    per_code = active.groupBy("outlet_code").agg(F.count(F.lit(1)).alias("_n"))
    repeated = per_code.agg(*check_row("repeated_outlet_codes", "all", F.sum(F.col("_n") - 1),
                                       F.sum("_n")))
    repeated = repeated.select(
        "check", "group", F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"), "rate", "warn")
    return union_checks(tests, repeated)


def check_unit_coverage(lines: DataFrame, threshold: float = UNIT_FAILURE_SHARE) -> DataFrame:
    """Lines whose unit is neither ``CASE`` nor ``EACH``: overall and per failing unit."""
    per_unit = (lines.groupBy("qty_uom").agg(F.count(F.lit(1)).alias("_n"))
                .withColumn("_unknown", ~F.coalesce(F.col("qty_uom").isin("CASE", "EACH"), F.lit(False))))
    # One row per distinct unit: a small table, so the total is a window over it.
    with_total = per_unit.withColumn("_total", F.sum("_n").over(Window.partitionBy()))
    failing = with_total.filter("_unknown")
    rate = ratio(F.col("_n"), F.col("_total"))
    rows = failing.select(*check_row("unknown_unit", null_label(F.col("qty_uom")), F.col("_n"),
                                     F.col("_total"), warn=rate > threshold))
    failed_all = F.sum(F.when(F.col("_unknown"), F.col("_n")).otherwise(0))
    total_all = F.sum("_n")
    overall = per_unit.agg(*check_row("unknown_unit", "all", F.coalesce(failed_all, F.lit(0)),
                                      F.coalesce(total_all, F.lit(0)),
                                      warn=ratio(failed_all, total_all) > threshold))
    return union_checks(overall, rows)


def check_time_parsing(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Creation times that fail to parse per source system, arrivals per vendor."""
    # Marts already carry the parsed times; raw tables are parsed here.
    created_at = F.col("created_at_parsed") if "created_at_parsed" in orders.columns else order_created_at()
    arrival = (F.col("actual_arrival_parsed") if "actual_arrival_parsed" in deliveries.columns
               else delivery_actual_arrival())
    created = (orders.withColumn("_parsed", created_at)
               .groupBy(null_label(F.col("source_system")).alias("_g"))
               .agg(*check_row("order_created_at", F.col("_g"),
                               F.count_if(F.col("_parsed").isNull()), F.count(F.lit(1))))
               .drop("_g"))
    arrived = (deliveries.withColumn("_parsed", arrival)
               .groupBy(null_label(F.col("telematics_vendor")).alias("_g"))
               .agg(*check_row("delivery_actual_arrival", F.col("_g"),
                               F.count_if(F.col("actual_arrival").isNotNull() & F.col("_parsed").isNull()),
                               F.count(F.lit(1))))
               .drop("_g"))
    return union_checks(created, arrived)


def check_return_signs(returns: DataFrame) -> DataFrame:
    """Credit notes with a negative quantity (informational); rate 0 on empty input."""
    failed = F.count_if(F.col("return_qty") < 0)
    total = F.count(F.lit(1))
    return returns.agg(*check_row("negative_return_qty", "all", failed, total, warn=F.lit(False),
                                  rate=F.coalesce(ratio(failed, total), F.lit(0.0))))


def price_window_counts(lines: DataFrame, orders: DataFrame, history: DataFrame) -> DataFrame:
    """One row of totals: dated order lines (``lines``), rows they give when joined to the price
    windows in force (``priced``), and those without a window (``missing``).

    Lines are counted per product and order date before the windows are joined, so
    that join has a row for each product and day, however many lines a product has.
    """
    days = (lines.select("order_id", "product_id").join(orders.select("order_id", "order_date"), "order_id")
            .groupBy("product_id", "order_date").agg(F.count(F.lit(1)).alias("_n")))
    windows = history.select(F.col("product_id").alias("_product"), "effective_from", "effective_to")
    in_force = ((F.col("product_id") == F.col("_product")) & (F.col("effective_from") <= F.col("order_date"))
                & (F.col("effective_to").isNull() | (F.col("order_date") <= F.col("effective_to"))))
    per_day = (days.join(windows, in_force, "left").groupBy("product_id", "order_date")
               .agg(F.first("_n").alias("_n"), F.count("_product").alias("_windows")))
    total = lambda n: F.coalesce(F.sum(n), F.lit(0))
    return per_day.agg(total(F.col("_n")).alias("lines"),
                       total(F.col("_n") * F.greatest("_windows", F.lit(1))).alias("priced"),
                       total(F.when(F.col("_windows") == 0, F.col("_n"))).alias("missing"))


def check_price_coverage(counts: DataFrame, threshold: float = PRICE_WINDOW_MISSING_SHARE) -> DataFrame:
    """Priced rows without a price window; warns above the threshold share."""
    failed, total = F.col("missing"), F.col("priced")
    return counts.select(*check_row("price_window_missing", "all", failed, total,
                                    warn=ratio(failed, total) > threshold))


def check_price_overlap(counts: DataFrame) -> DataFrame:
    """Extra priced rows created by lines that fall into overlapping windows."""
    return counts.select(*check_row("price_window_overlap", "all", F.col("priced") - F.col("lines"), F.col("lines")))


def check_price_windows(counts: DataFrame) -> DataFrame:
    """Both price-window checks: missing and overlapping windows."""
    return union_checks(check_price_coverage(counts), check_price_overlap(counts))

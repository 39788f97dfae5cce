"""Approximate measures for trend tracking at scale.

All three rely on mergeable sketches that Spark combines map-side, so a hot
key (a route or month holding a third of the rows) never lands whole in one
task: HyperLogLog for distinct counts, Greenwald-Khanna quantile summaries
for percentiles, and the Misra-Gries style frequent-items counter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Size of the distinct-count sketch: 2 ** 14 registers, a standard error of about 0.8 %.
# Up to some hundred values it holds their hashes themselves, so small counts are exact.
SKETCH_BITS = 14
# Accuracy of the quantile summaries (rank error about 1/accuracy of the count).
PERCENTILE_ACCURACY = 10000
DELAY_QUANTILES = [0.5, 0.9, 0.95]
# Frequent-product support: every product on at least this share of lines is reported.
FREQUENT_SHARE = 0.01
# Candidate search support, a little below the report threshold.
CANDIDATE_SUPPORT = 0.009


def approx_ordering_outlets_by_month(orders: DataFrame) -> DataFrame:
    """Per order month: exact order count and an estimate of distinct ordering outlets."""
    outlets = F.hll_sketch_estimate(F.hll_sketch_agg("outlet_id", F.lit(SKETCH_BITS)))
    return (orders.groupBy(F.trunc("order_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), outlets.alias("approx_outlets")))


def delay_percentiles_by_route(deliveries: DataFrame) -> DataFrame:
    """Approximate median, 90th and 95th percentile delay per route (nulls ignored)."""
    quantiles = F.percentile_approx("delay_minutes", DELAY_QUANTILES, PERCENTILE_ACCURACY)
    return (deliveries.filter(F.col("delay_minutes").isNotNull())
            .groupBy("route_id")
            .agg(F.count(F.lit(1)).alias("delay_count"), quantiles.alias("_q"))
            .select("route_id", "delay_count",
                    F.col("_q")[0].cast("int").alias("p50_delay_minutes"),
                    F.col("_q")[1].cast("int").alias("p90_delay_minutes"),
                    F.col("_q")[2].cast("int").alias("p95_delay_minutes")))


def frequent_products(lines: DataFrame, share: float = FREQUENT_SHARE,
                      support: float = CANDIDATE_SUPPORT) -> DataFrame:
    """Products on at least ``share`` of all lines, with their share of lines.

    A frequent-items pass finds candidates (at most 1/support of them, every
    product above the support among them), then one aggregation counts only
    the candidates; every other line falls into a single "other" bucket that
    supplies the total.
    """
    candidates = (lines.stat.freqItems(["product_id"], support)
                  .select(F.explode("product_id_freqItems").alias("product_id"))
                  .withColumn("_candidate", F.lit(True)))
    # At most 1/support candidate ids, so this side is small by construction.
    tagged = lines.select("product_id").join(F.broadcast(candidates), "product_id", "left")
    counts = (tagged.groupBy(F.when(F.col("_candidate"), F.col("product_id")).alias("product_id"))
              .agg(F.count(F.lit(1)).alias("_n")))
    # One row per candidate plus one: the window spans at most 1/support + 1 rows.
    total = F.sum("_n").over(Window.partitionBy())
    return (counts.withColumn("line_share", F.col("_n") / total)
            .filter(F.col("product_id").isNotNull() & (F.col("line_share") >= share))
            .select("product_id", "line_share"))

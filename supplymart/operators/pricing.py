"""Price position: gaps of matched listings against our MRP, and top SKUs.

``price_gap`` validates each match by comparing the MRP the competitor shows
with ours; flagged rows are kept but excluded from the lowest-price and index
reports.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart.functions.arith import money
from supplymart.functions.ranking import top_n

# A shown MRP more than this many percent away from ours flags the match.
MRP_TOLERANCE_PCT = 10
# The city the lowest-price report covers by default.
PRICE_CITY = "mumbai"
TOP_SKUS = 20

PRICE_GAP_COLUMNS = ["url", "position", "listing_id", "city", "matched_product_id", "matched_sku_code",
                     "match_score", "price_inr", "mrp_inr", "our_mrp_inr", "mrp_diff_pct",
                     "mrp_mismatch_flag", "price_gap_inr", "price_gap_pct"]


def mrp_difference(theirs: Column, ours: Column) -> Column:
    """How far two MRPs are apart, in percent of ours; null if either is null or ours is 0."""
    return F.when(ours != 0, (F.abs(theirs - ours).cast("double") / ours.cast("double")) * 100)


def price_gap(matches: DataFrame, products: DataFrame, tolerance: float = MRP_TOLERANCE_PCT) -> DataFrame:
    """Matched listings with our current MRP, the MRP check and the price gap.

    ``mrp_diff_pct`` is |their MRP - ours| / ours × 100 (null if either is null or
    ours is 0). The flag is set above the tolerance, and also when ours is 0 and
    theirs is not; an unknown difference does not flag. The gap is their price
    minus our MRP, in rupees and as a percentage of our MRP.
    """
    ours = products.select(F.col("product_id").alias("matched_product_id"),
                           F.col("mrp_inr").alias("our_mrp_inr"))
    theirs, our = F.col("mrp_inr"), F.col("our_mrp_inr")
    flag = (F.when(our == 0, F.coalesce(theirs != 0, F.lit(False)))
            .otherwise(F.coalesce(F.abs(theirs - our) * 100 > our * F.lit(Decimal(str(tolerance))), F.lit(False))))
    gap = (F.col("price_inr") - our).cast("decimal(18,2)")
    return (matches.filter(F.col("matched_product_id").isNotNull())
            .join(ours, "matched_product_id", "left")
            .withColumn("mrp_diff_pct", mrp_difference(theirs, our))
            .withColumn("mrp_mismatch_flag", flag)
            .withColumn("price_gap_inr", gap)
            .withColumn("price_gap_pct", F.when(our != 0, (F.col("price_gap_inr").cast("double")
                                                           / our.cast("double")) * 100))
            .select(*PRICE_GAP_COLUMNS))


def top_skus_by_value(lines: DataFrame, n: int = TOP_SKUS) -> DataFrame:
    """The ``n`` products with the largest total line value over all order lines."""
    totals = lines.groupBy("product_id").agg(money(F.sum("line_value_inr")).alias("total_order_value_inr"))
    ranked = top_n(totals, [F.col("total_order_value_inr").desc_nulls_last(), F.col("product_id").asc()], n)
    return ranked.select("rank", "product_id", "total_order_value_inr")


def lowest_observed_price(gaps: DataFrame, city: str = PRICE_CITY) -> DataFrame:
    """Minimum price per matched product among the city's unflagged matches."""
    return (gaps.filter((F.col("city") == city) & ~F.col("mrp_mismatch_flag")
                        & F.col("price_inr").isNotNull())
            .groupBy("matched_product_id")
            .agg(F.min("price_inr").alias("lowest_observed_price_inr"),
                 F.count(F.lit(1)).alias("listing_count")))


def price_position(top: DataFrame, products: DataFrame, lowest: DataFrame) -> DataFrame:
    """Top SKUs with our MRP, the lowest validated competitor price and the gap."""
    catalogue = products.select("product_id", "sku_code", "product_name", "mrp_inr")
    low = lowest.select(F.col("matched_product_id").alias("product_id"), "lowest_observed_price_inr")
    gap = (F.col("lowest_observed_price_inr") - F.col("mrp_inr")).cast("decimal(18,2)")
    return (top.join(catalogue, "product_id", "left").join(low, "product_id", "left")
            .withColumn("price_gap_inr", gap)
            .withColumn("price_gap_pct", F.when(F.col("mrp_inr") != 0,
                                                F.col("price_gap_inr").cast("double")
                                                / F.col("mrp_inr").cast("double") * 100))
            .select("rank", "product_id", "sku_code", "product_name", "total_order_value_inr", "mrp_inr",
                    "lowest_observed_price_inr", "price_gap_inr", "price_gap_pct"))


def competitor_price_index_by_city(gaps: DataFrame, listings: DataFrame) -> DataFrame:
    """Average price gap per city and listing category over validated matches."""
    category = listings.select("url", "position", "category")
    rows = (gaps.filter(~F.col("mrp_mismatch_flag") & F.col("price_gap_pct").isNotNull())
            .join(category, ["url", "position"], "left"))
    return (rows.groupBy("city", "category")
            .agg(F.count(F.lit(1)).alias("matched_listings"),
                 F.avg("price_gap_pct").alias("avg_price_gap_pct"),
                 F.avg((F.col("price_gap_inr") < 0).cast("double")).alias("share_below_our_mrp"),
                 F.count_distinct("matched_product_id").alias("distinct_products")))

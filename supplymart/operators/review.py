"""Listings whose product match is in doubt, with their candidates, for a person to decide."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplymart.operators.matching import LISTING_KEY, prepare_listings, score_candidates
from supplymart.operators.pricing import mrp_difference


def match_review_queue(listings: DataFrame, matches: DataFrame, gaps: DataFrame, products: DataFrame) -> DataFrame:
    """Every candidate of each listing in doubt, the most similar first.

    A listing is in doubt if its MRP departs from that of its product (``MRP_MISMATCH``)
    or no candidate's title was similar enough (``BELOW_THRESHOLD``). Only listings in
    doubt are scored again.
    """
    doubts = (gaps.filter("mrp_mismatch_flag").select(*LISTING_KEY, F.lit("MRP_MISMATCH").alias("review_reason"),
                                                      "matched_product_id")
              .unionByName(matches.filter(F.col("match_reason").startswith("below_threshold"))
                           .select(*LISTING_KEY, F.lit("BELOW_THRESHOLD").alias("review_reason"), "matched_product_id")))
    in_doubt = listings.join(doubts, LISTING_KEY, "left_semi")
    candidates = score_candidates(prepare_listings(in_doubt, products), products)
    best_first = Window.partitionBy(*LISTING_KEY).orderBy(F.col("score").desc(), "product_id")
    return (candidates.withColumn("candidate_rank", F.row_number().over(best_first))
            .join(doubts, LISTING_KEY).join(in_doubt.select(*LISTING_KEY, "city", "mrp_inr"), LISTING_KEY)
            .join(products.select("product_id", F.col("mrp_inr").alias("our_mrp_inr")), "product_id")
            .select(*LISTING_KEY, "city", "review_reason", "product_id", "candidate_rank", "score",
                    mrp_difference(F.col("mrp_inr"), F.col("our_mrp_inr")).alias("mrp_diff_pct"),
                    F.coalesce(F.col("product_id") == F.col("matched_product_id"), F.lit(False)).alias("is_current_match")))

"""Matching against a brute-force implementation of the same rules, and unit edge cases."""

import os
import random
import re
import tracemalloc
from difflib import SequenceMatcher

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from supplymart.operators import listings as listing_ops
from supplymart.operators import pricing
from supplymart.plans.listings import competitor_listings
from supplymart.sources import site_pages
from supplymart.sources.tables import read_table
from tests.conftest import DATA_ROOT

NOISE = [r"\bPack of \d+\b", r"\bCombo\b", r"\(New\)", r"\|\s*Best Before \d+M", r"-\s*Family Pack"]


def brute_clean(title):
    if not title:
        return ""
    for p in NOISE:
        title = re.sub(p, "", title, flags=re.IGNORECASE)
    return re.sub(r"\s+", " ", title).strip()


def brute_pack(raw):
    if not raw:
        return None, None
    m = re.match(r"([\d.]+)\s*(g|ml|kg|l)\b", raw.strip(), re.IGNORECASE)
    if not m:
        return None, None
    try:
        return float(m.group(1)), m.group(2).upper()
    except ValueError:
        return None, None


def brute_brand(clean, brands):
    hits = [b for b in brands if clean.upper().startswith(b.upper())]
    if not hits:
        return None
    return sorted(hits, key=lambda b: (-len(b), b))[0]


def brute_match(listing, products, brands):
    clean = brute_clean(listing["title_raw"])
    value, uom = brute_pack(listing["pack_size_raw"])
    brand = brute_brand(clean, brands)
    if brand is None or value is None:
        return None, None, "no_brand_or_pack_parsed"
    cands = [p for p in products if p["brand"] is not None and p["brand"].upper() == brand.upper()
             and p["pack_size_value"] == value and (p["pack_size_uom"] or "").upper() == uom]
    if not cands:
        return None, None, "no_candidate_brand_pack_combo"
    scored = sorted(((SequenceMatcher(None, clean.upper(), p["product_name"].upper(), autojunk=False).ratio(),
                      p["product_id"]) for p in cands), key=lambda s: (-s[0], s[1]))
    score, pid = scored[0]
    reason = "unique_brand_pack_match" if len(cands) == 1 else f"fuzzy_tiebreak_among_{len(cands)}_candidates"
    if score < 0.45:
        return None, round(score, 3), f"below_threshold_0.45 ({reason})"
    return pid, round(score, 3), reason


def test_price_gap_mrp_check(spark):
    matches = spark.createDataFrame(
        [("u", i, "1", "mumbai", 1, "S1", 1.0, 180, mrp) for i, mrp in enumerate([219, 221, None, 220])],
        "url string, position int, listing_id string, city string, matched_product_id bigint, "
        "matched_sku_code string, match_score double, price_inr int, mrp_inr int") \
        .withColumn("price_inr", F.col("price_inr").cast("decimal(18,2)")) \
        .withColumn("mrp_inr", F.col("mrp_inr").cast("decimal(18,2)"))
    products = spark.createDataFrame([(1, 200)], "product_id bigint, mrp_inr int") \
        .withColumn("mrp_inr", F.col("mrp_inr").cast("decimal(18,2)"))
    rows = sorted(pricing.price_gap(matches, products).collect(), key=lambda r: r.position)
    assert [r.mrp_mismatch_flag for r in rows] == [False, True, False, False]
    assert str(rows[0].price_gap_inr) == "-20.00" and rows[0].price_gap_pct == -10.0
    zero = products.withColumn("mrp_inr", F.lit(0).cast("decimal(18,2)"))
    flags = sorted(pricing.price_gap(matches, zero).collect(), key=lambda r: r.position)
    assert [r.mrp_mismatch_flag for r in flags] == [True, True, False, True]
    assert all(r.mrp_diff_pct is None and r.price_gap_pct is None for r in flags)


def peak_bytes(udf, *columns):
    """Most bytes of Python objects while a function handles a batch."""
    tracemalloc.start()
    try:
        assert len(udf.func(*columns)) == len(columns[0])
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_listings_take_one_python_worker_for_a_task(spark):
    pages = read_table(spark, os.path.join(DATA_ROOT, "sf0.01"), "site_pages").filter("city is not null")
    cards = listing_ops.read_cards(pages)
    plan = listing_ops.extract_listings(cards)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    # Cards are handed on while later pages of the same batch are still to be read.
    page = '<div class="product-item" data-listing-id="1"></div>'
    handed = list(listing_ops._read_cards.func(iter([pa.array([page] * 100)])))
    assert len(handed) > 1 and sum(len(h) for h in handed) == 100

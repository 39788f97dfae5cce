"""Metrics and price checks on a few hand-made rows with stated answers."""

import datetime as dt
from decimal import Decimal

import pytest

from supplymart.functions.components import connected_components
from supplymart.operators import pricing, quality
from supplymart.plans import listings


def test_long_chains_are_one_component(spark):
    chain = spark.range(1, 1000).selectExpr("id AS a", "id - 1 AS b")
    rows = connected_components(chain.unionByName(spark.createDataFrame([(5000, 6000), (None, 1)], "a long, b long"))).collect()
    assert {r.node: r.component for r in rows} == {i: 0 for i in range(1, 1000)} | {6000: 5000}


@pytest.mark.parametrize(("ours", "theirs", "flag"), [
    ("0.70", "0.77", False), ("1.40", "1.54", False), ("2.80", "3.08", False), ("2.80", "3.09", True), ("0.00", "1.00", True)])
def test_exactly_the_tolerance_is_no_mismatch(spark, ours, theirs, flag):
    money = "decimal(18,2)"
    matches = spark.createDataFrame(
        [("/p", 1, "9", "delhi", 1, "S1", 100, Decimal("1.00"), Decimal(theirs))],
        f"url string, position int, listing_id string, city string, matched_product_id long, matched_sku_code string, "
        f"match_score int, price_inr {money}, mrp_inr {money}")
    products = spark.createDataFrame([(1, Decimal(ours))], f"product_id long, mrp_inr {money}")
    assert pricing.price_gap(matches, products, 10.0).first().mrp_mismatch_flag is flag


MONEY = "decimal(18,2)"


def _rows(df):
    return sorted((tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()), key=str)


@pytest.fixture
def gaps(spark):
    rows = [("/a", 1, "mumbai", 1, "90", "-10", -10.0, False), ("/a", 2, "mumbai", 1, "95", "-5", -5.0, False),
            ("/a", 3, "mumbai", 1, "10", "-90", -90.0, True), ("/a", 4, "mumbai", 1, None, None, None, False),
            ("/b", 1, "delhi", 1, "20", "-80", -80.0, False), ("/a", 5, "mumbai", 2, "60", "10", 20.0, False)]
    money = lambda v: v and Decimal(v)
    return spark.createDataFrame([(u, p, c, i, money(price), money(gap), pct, flag) for u, p, c, i, price, gap, pct, flag in rows],
                                 f"url string, position int, city string, matched_product_id long, price_inr {MONEY}, "
                                 f"price_gap_inr {MONEY}, price_gap_pct double, mrp_mismatch_flag boolean")


def test_lowest_price_and_position_use_validated_prices_of_the_city(spark, gaps):
    lowest = pricing.lowest_observed_price(gaps)
    assert _rows(lowest) == [(1, 90.0, 2), (2, 60.0, 1)]
    top = spark.createDataFrame([(1, 2, Decimal(500)), (2, 1, Decimal(400)), (3, 7, Decimal(300)), (4, 8, None)],
                                f"rank int, product_id long, total_order_value_inr {MONEY}")
    products = spark.createDataFrame([(1, "S1", "One", Decimal(100)), (2, "S2", "Two", Decimal(0)), (7, "S7", "Seven", Decimal(9))],
                                     f"product_id long, sku_code string, product_name string, mrp_inr {MONEY}")
    assert _rows(pricing.price_position(top, products, lowest)) == [
        (1, 2, "S2", "Two", 500.0, 0.0, 60.0, 60.0, None), (2, 1, "S1", "One", 400.0, 100.0, 90.0, -10.0, -10.0),
        (3, 7, "S7", "Seven", 300.0, 9.0, None, None, None), (4, 8, None, None, None, None, None, None, None)]


def test_price_index_groups_by_city_and_category(spark, gaps):
    categories = spark.createDataFrame([("/a", 1, "Dairy"), ("/a", 2, "Dairy"), ("/a", 5, "Dairy"), ("/b", 1, None)],
                                       "url string, position int, category string")
    assert _rows(pricing.competitor_price_index_by_city(gaps, categories)) == [
        ("delhi", None, 1, -80.0, 1.0, 1), ("mumbai", "Dairy", 3, 5 / 3, 2 / 3, 2)]


def test_listing_checks_and_failing_cards(spark):
    rows = spark.createDataFrame([("delhi", "IN_STOCK", "", Decimal(1)), ("delhi", None, None, None), (None, "IN_STOCK", "t", None)],
                                 f"city string, availability string, title_raw string, price_inr {MONEY}")
    got = {(r.check, r.group): (r.failed, r.total) for r in listings.listing_field_checks(rows).collect()}
    assert got == {("missing_title", "all"): (2, 3), ("missing_price", "all"): (2, 3), ("missing_price", "city:delhi"): (1, 2),
                   ("missing_price", "city:null"): (1, 1), ("missing_price", "availability:IN_STOCK"): (1, 2),
                   ("missing_price", "availability:null"): (1, 1)}
    card = lambda i, price: f'<div class="product-item" data-listing-id="{i}"><b class="sellingPrice">{price}</b></div>'
    pages = spark.createDataFrame(
        [(1, "/city/x/b/index.html", "x", dt.datetime(2026, 1, 1), 200, card(1, "5") + card(2, "-")),
         (2, "/city/x/a/index.html", "x", dt.datetime(2026, 1, 1), 200, card(3, "-")),
         (3, "/city/x/a/index.html", "x", dt.datetime(2026, 1, 2), 200, card(4, "-")), (4, "/c.html", "x", dt.datetime(2026, 1, 1), 200, card(5, "-"))],
        "page_id long, url string, city string, fetched_at timestamp, http_status int, html string")
    assert _rows(listings.sample_failing_cards(pages)) == [(1, "/city/x/a/index.html", 1, "4", card(4, "-")),
                                                           (2, "/city/x/b/index.html", 2, "2", card(2, "-"))]


def test_price_windows_are_counted_without_joining_lines(spark):
    day = lambda d: dt.date(2026, 1, d)
    orders = spark.createDataFrame([(1, day(5)), (2, day(20))], "order_id long, order_date date")
    lines = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (2, 8), (2, None), (9, 7)], "order_id long, product_id long")
    history = spark.createDataFrame([(7, day(1), day(10)), (7, day(5), None), (8, day(21), None)],
                                    "product_id long, effective_from date, effective_to date")
    # Two lines in two windows, one line in one, two without any; the unknown order's line has no date.
    counts = quality.price_window_counts(lines, orders, history)
    assert _rows(counts) == [(5, 7, 2)]
    assert [(r.check, r.failed, r.total) for r in quality.check_price_windows(counts).collect()] == [
        ("price_window_missing", 2, 7), ("price_window_overlap", 2, 5)]
    assert _rows(quality.price_window_counts(lines.limit(0), orders, history)) == [(0, 0, 0)]

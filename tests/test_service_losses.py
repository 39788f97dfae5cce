"""Cases, fiscal quarters, losses, the excursion flag, unusable rows and doubtful matches."""

import json
import os
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from supplymart.operators import losses, review, service
from supplymart.operators.pricing import price_gap
from supplymart.plans import listings, service as jobs
from supplymart.sources.marts import mart_root, read_mart
from supplymart.sources.tables import Tables
from tests.conftest import DATA_ROOT
from tests.oracle import assert_matches_sql

SF = os.path.join(DATA_ROOT, "sf0.01")
MONEY = "decimal(18,2)"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), [
    (jobs.fill_rate_by_outlet_cases, jobs.FILL_RATE_BY_OUTLET_CASES_SQL),
    (jobs.build_quarterly_service_mart, jobs.SERVICE_BY_QUARTER_SQL),
    (jobs.returns_share_of_dispatch, jobs.RETURNS_SHARE_OF_DISPATCH_SQL),
    (jobs.cold_chain_return_impact, jobs.COLD_CHAIN_RETURN_IMPACT_SQL),
    (jobs.cost_to_serve_by_outlet, jobs.COST_TO_SERVE_BY_OUTLET_SQL),
    (jobs.diagnose_excursion_flag, jobs.DIAGNOSE_EXCURSION_FLAG_SQL),
    (jobs.quarantine_unusable_rows, jobs.UNUSABLE_ROWS_SQL)])
def test_jobs_equal_their_statements(spark, scale, job, sql):
    base = os.path.join(DATA_ROOT, scale)
    assert_matches_sql(job(spark, base), sql, base)


def test_fiscal_years_start_in_april_and_are_named_by_their_end(spark):
    days = {date(2026, 3, 31): "Q4 FY26", date(2026, 4, 1): "Q1 FY27", date(2026, 12, 31): "Q3 FY27",
            date(2027, 1, 1): "Q4 FY27", date(2099, 5, 31): "Q1 FY00"}
    rows = spark.createDataFrame([(d,) for d in days], "d date").select("d", service.fiscal_quarter(F.col("d")).alias("q"))
    assert {r.d: r.q for r in rows.collect()} == days


def test_members_of_a_level_add_up_to_the_network(spark):
    rows = jobs.build_quarterly_service_mart(spark, SF).groupBy("fiscal_quarter", "level").agg(
        F.sum("total_ordered_eaches").alias("eaches"), F.sum("total_deliveries").alias("deliveries")).collect()
    totals = {(r.fiscal_quarter, r.level): (r.eaches, r.deliveries) for r in rows}
    for quarter in {q for q, _ in totals}:
        assert totals[quarter, "NETWORK"] == totals[quarter, "REGION"] == totals[quarter, "OUTLET"]


def test_orders_with_two_deliveries_count_their_value_once_and_their_freight_twice(spark):
    outlets = spark.createDataFrame([(1, "A", "a", "Pune", 5, 0, None, None, None, None)], "outlet_id long, outlet_code string, "
                                    "outlet_name string, city string, region_id long, is_deleted int, gst_number string, "
                                    "phone string, latitude double, longitude double")
    orders = spark.createDataFrame([(10, 1), (11, 1)], "order_id long, outlet_id long")
    lines = spark.createDataFrame([(10, "CASE", 2, 2, 2, 6, Decimal(100)), (11, "EACH", 9, 9, 9, 1, Decimal(900))],
                                  "order_id long, qty_uom string, ordered_qty long, allocated_qty long, delivered_qty long, "
                                  f"case_pack_at_order int, line_value_inr {MONEY}")
    deliveries = spark.createDataFrame([(10, 7), (10, 7), (10, None)], "order_id long, warehouse_id long")
    returns = spark.createDataFrame([(11, Decimal(-4)), (10, Decimal(30)), (None, Decimal(99))],
                                    f"order_id long, credit_note_value_inr {MONEY}")
    freight = spark.createDataFrame([(7, 0.5)], "warehouse_id long, freight_cost_per_delivered_each_inr double")
    row, = losses.cost_to_serve_by_outlet(outlets, orders, lines, deliveries, returns, freight).collect()
    assert tuple(row) == (1, "A", 5, Decimal(100), 12.0, Decimal(26), 0.38)


def test_quarantine_keeps_whole_rows(spark):
    jobs.quarantine_unusable_rows(spark, os.path.join(DATA_ROOT, "odd"))
    stored = read_mart(spark, mart_root(spark, os.path.join(DATA_ROOT, "odd")), jobs.UNUSABLE_ROWS)
    raw = Tables(spark, os.path.join(DATA_ROOT, "odd")).order_lines
    row = stored.filter("table_name = 'order_lines'").first()
    kept = json.loads(row.raw_row)
    assert list(kept) == raw.columns and kept["order_line_id"] == row.row_id


def test_doubtful_matches_come_with_all_their_candidates(spark):
    run = listings.PriceGapRun(Tables(spark, SF))
    products = run.tables.products
    queue = review.match_review_queue(run.listings, run.matches, run.gaps, products).cache()
    scored = {(r.url, r.position, r.product_id): r.score for r in listings.score_candidates(spark, SF).collect()}
    doubts = {(r.url, r.position): r.matched_product_id for r in run.gaps.filter("mrp_mismatch_flag").collect()}
    below = {(r.url, r.position) for r in run.matches.filter("match_reason like 'below%'").collect()}
    rows = queue.collect()
    assert {(r.url, r.position, r.product_id): r.score for r in rows} == {
        k: s for k, s in scored.items() if k[:2] in doubts or k[:2] in below}
    assert len(rows) == len({(r.url, r.position, r.product_id) for r in rows}) > 0
    current = {(r.url, r.position): r for r in rows if r.is_current_match}
    assert {k: r.product_id for k, r in current.items()} == doubts and all(r.candidate_rank == 1 for r in current.values())
    differences = {(r.url, r.position): r.mrp_diff_pct for r in price_gap(run.matches, products).collect()}
    assert all(r.mrp_diff_pct == differences[k] for k, r in current.items())

"""Jobs for data-quality checks, reconciliation analyses, sketches, clusters and risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplymart.functions.checks import union_checks
from supplymart.operators import clusters, quality, reconcile, risk, sketches
from supplymart.operators.cleaning import clean_outlets
from supplymart.plans import core
from supplymart.plans import freight as freight_jobs
from supplymart.plans import listings as listing_jobs
from supplymart.sources.marts import MartBuild, mart_root
from supplymart.sources.tables import RAW_TABLES, Tables


def _window_counts(t: Tables) -> DataFrame:
    return quality.price_window_counts(t.order_lines, t.order_headers, t.product_price_history)


def check_outlets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test outlets and repeated outlet codes among active outlets."""
    return quality.check_outlets(clean_outlets(Tables(spark, base_dir).outlets))


def check_unit_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines whose unit cannot be converted to eaches."""
    return quality.check_unit_coverage(Tables(spark, base_dir).order_lines)


def check_time_parsing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creation and arrival times that fail to parse."""
    t = Tables(spark, base_dir)
    return quality.check_time_parsing(t.order_headers, t.deliveries)


def check_return_signs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit notes with a negative return quantity."""
    return quality.check_return_signs(Tables(spark, base_dir).returns_credit_notes)


def check_price_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines without a price window on their order date."""
    return quality.check_price_coverage(_window_counts(Tables(spark, base_dir)))


def check_price_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extra priced rows from overlapping price windows."""
    return quality.check_price_overlap(_window_counts(Tables(spark, base_dir)))


def core_checks(t: Tables) -> DataFrame:
    """Every check of the core build, from the raw tables."""
    return union_checks(
        quality.check_outlets(clean_outlets(t.outlets)),
        quality.check_unit_coverage(t.order_lines),
        quality.check_time_parsing(t.order_headers, t.deliveries),
        quality.check_return_signs(t.returns_credit_notes),
        quality.check_price_windows(_window_counts(t)),
    )


def data_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every check of the core, freight, listing and matching builds in one report.

    The report is published as mart ``data_quality_report``. Warnings are values in it
    and never fail the run.
    """
    t = Tables(spark, base_dir)
    run = listing_jobs.PriceGapRun(t)
    report = union_checks(
        core_checks(t),
        freight_jobs.check_freight_coverage_rows(freight_jobs.freight_cost_by_warehouse(spark, base_dir)),
        listing_jobs.listing_field_checks(run.listings),
        listing_jobs.match_quality_checks(run.matches, run.gaps, run.position),
    )
    with MartBuild(spark, mart_root(spark, base_dir)) as build:
        build.write("data_quality_report", report)
    return build.read("data_quality_report")


def outlet_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active outlets sharing name and city, or a tax number."""
    return reconcile.outlet_collisions(clean_outlets(Tables(spark, base_dir).outlets))


def reconcile_order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose header value disagrees with their lines."""
    t = Tables(spark, base_dir)
    return reconcile.reconcile_order_totals(t.order_headers, t.order_lines)


def period_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily order counts against the same weekday's mean."""
    return reconcile.period_completeness(Tables(spark, base_dir).order_headers)


def return_sign_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of negative return quantities by reason and by disposition."""
    return reconcile.return_sign_profile(Tables(spark, base_dir).returns_credit_notes)


def profile_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row, null and distinct counts for every column of every raw table."""
    t = Tables(spark, base_dir)
    raw = {name: t.spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet") for name in RAW_TABLES}
    return reconcile.profile_tables(raw)


def approx_ordering_outlets_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and estimated distinct ordering outlets per month."""
    return sketches.approx_ordering_outlets_by_month(Tables(spark, base_dir).order_headers)


def delay_percentiles_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate delay percentiles per route."""
    return sketches.delay_percentiles_by_route(Tables(spark, base_dir).deliveries)


def frequent_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products on at least one percent of order lines."""
    return sketches.frequent_products(Tables(spark, base_dir).order_lines)


def outlet_duplicate_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of active outlets linked by shared tax numbers or phones."""
    return clusters.outlet_duplicate_clusters(clean_outlets(Tables(spark, base_dir).outlets))


def late_delivery_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk of each delivery arriving over two hours late, from a model fitted on past deliveries."""
    t = Tables(spark, base_dir)
    return risk.late_delivery_risk(t.deliveries, t.order_headers, t.outlets)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above that have an exact answer.

_CHECK = """'{check}' AS "check", {group} AS "group", CAST({failed} AS BIGINT) AS failed,
       CAST({total} AS BIGINT) AS total, CAST({failed} AS DOUBLE) / NULLIF({total}, 0) AS rate,
       coalesce({warn}, false) AS warn"""

CHECK_OUTLETS_SQL = f"""
WITH o AS ({core._ACTIVE_OUTLETS})
SELECT {_CHECK.format(check='test_outlets', group="'all'", failed='COUNT(*) FILTER (WHERE is_test)',
                      total='COUNT(*)', warn='false')} FROM o
UNION ALL
SELECT {_CHECK.format(check='repeated_outlet_codes', group="'all'",
                      failed='(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT outlet_code FROM o)))',
                      total='COUNT(*)',
                      warn='(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT outlet_code FROM o))) > 0')}
FROM o
"""

_UNKNOWN_UNIT = "(qty_uom IS NULL OR qty_uom NOT IN ('CASE', 'EACH'))"

CHECK_UNIT_COVERAGE_SQL = f"""
SELECT {_CHECK.format(check='unknown_unit', group="'all'", failed=f'COUNT(*) FILTER (WHERE {_UNKNOWN_UNIT})',
                      total='COUNT(*)',
                      warn=f'CAST(COUNT(*) FILTER (WHERE {_UNKNOWN_UNIT}) AS DOUBLE) / NULLIF(COUNT(*), 0) > 0.001')}
FROM order_lines
UNION ALL
SELECT {_CHECK.format(check='unknown_unit', group="coalesce(qty_uom, 'null')", failed='COUNT(*)',
                      total='(SELECT COUNT(*) FROM order_lines)',
                      warn='CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM order_lines) > 0.001')}
FROM order_lines WHERE {_UNKNOWN_UNIT} GROUP BY qty_uom
"""

CHECK_TIME_PARSING_SQL = f"""
WITH o AS ({core.PARSE_ORDER_TIMES_SQL}), d AS ({core.PARSE_DELIVERY_TIMES_SQL})
SELECT {_CHECK.format(check='order_created_at', group="coalesce(source_system, 'null')",
                      failed='COUNT(*) FILTER (WHERE created_at_parsed IS NULL)', total='COUNT(*)',
                      warn='COUNT(*) FILTER (WHERE created_at_parsed IS NULL) > 0')}
FROM o GROUP BY source_system
UNION ALL
SELECT {_CHECK.format(check='delivery_actual_arrival', group="coalesce(telematics_vendor, 'null')",
                      failed='COUNT(*) FILTER (WHERE actual_arrival IS NOT NULL AND actual_arrival_parsed IS NULL)',
                      total='COUNT(*)',
                      warn='COUNT(*) FILTER (WHERE actual_arrival IS NOT NULL AND actual_arrival_parsed IS NULL) > 0')}
FROM d GROUP BY telematics_vendor
"""

CHECK_RETURN_SIGNS_SQL = """
SELECT 'negative_return_qty' AS "check", 'all' AS "group",
       COUNT(*) FILTER (WHERE return_qty < 0) AS failed, COUNT(*) AS total,
       coalesce(CAST(COUNT(*) FILTER (WHERE return_qty < 0) AS DOUBLE) / NULLIF(COUNT(*), 0), 0) AS rate,
       false AS warn
FROM returns_credit_notes
"""

CHECK_PRICE_COVERAGE_SQL = f"""
SELECT {_CHECK.format(check='price_window_missing', group="'all'",
                      failed='COUNT(*) FILTER (WHERE price_history_id IS NULL)', total='COUNT(*)',
                      warn='CAST(COUNT(*) FILTER (WHERE price_history_id IS NULL) AS DOUBLE) / NULLIF(COUNT(*), 0) > 0.01')}
FROM ({core.PRICE_AS_OF_ORDER_SQL})
"""

_LINES_WITH_ORDER = "(SELECT COUNT(*) FROM order_lines l WHERE l.order_id IN (SELECT order_id FROM order_headers))"

CHECK_PRICE_OVERLAP_SQL = f"""
SELECT {_CHECK.format(check='price_window_overlap', group="'all'",
                      failed=f'(COUNT(*) - {_LINES_WITH_ORDER})', total=_LINES_WITH_ORDER,
                      warn=f'(COUNT(*) - {_LINES_WITH_ORDER}) > 0')}
FROM ({core.PRICE_AS_OF_ORDER_SQL})
"""

OUTLET_COLLISIONS_SQL = f"""
WITH o AS ({core._ACTIVE_OUTLETS}),
m AS (
  SELECT 'name_city' AS kind, outlet_name, city_clean, CAST(NULL AS VARCHAR) AS gst_number,
         COUNT(*) AS outlet_count, COUNT(DISTINCT gst_number) AS distinct_gst,
         COUNT(DISTINCT phone) AS distinct_phone,
         COUNT(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
                             THEN struct_pack(a := latitude, b := longitude) END) AS distinct_coordinates
  FROM o WHERE outlet_name IS NOT NULL AND city_clean IS NOT NULL GROUP BY outlet_name, city_clean
  UNION ALL
  SELECT 'gst', NULL, NULL, gst_number, COUNT(*), COUNT(DISTINCT gst_number), COUNT(DISTINCT phone),
         COUNT(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
                             THEN struct_pack(a := latitude, b := longitude) END)
  FROM o WHERE gst_number IS NOT NULL GROUP BY gst_number)
SELECT *, distinct_gst = outlet_count AND distinct_phone = outlet_count
          AND distinct_coordinates = outlet_count AS all_differ
FROM m WHERE outlet_count >= 2
"""

RECONCILE_ORDER_TOTALS_SQL = """
WITH l AS (SELECT order_id, SUM(line_value_inr) AS s FROM order_lines GROUP BY order_id)
SELECT h.order_id, h.order_value_gross_inr,
       CAST(coalesce(l.s, 0) AS DECIMAL(28,2)) AS line_value_total_inr,
       CAST(h.order_value_gross_inr - coalesce(l.s, 0) AS DECIMAL(28,2)) AS difference_inr
FROM order_headers h LEFT JOIN l ON l.order_id = h.order_id
WHERE h.order_value_gross_inr IS NOT NULL AND abs(h.order_value_gross_inr - coalesce(l.s, 0)) >= 1
"""

PERIOD_COMPLETENESS_SQL = """
WITH cal AS (
  SELECT CAST(unnest(generate_series(MIN(order_date), MAX(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date
  FROM order_headers),
d AS (SELECT order_date, COUNT(*) AS orders FROM order_headers GROUP BY order_date),
days AS (SELECT c.order_date, CAST(isodow(c.order_date) AS INTEGER) AS weekday,
                CAST(coalesce(d.orders, 0) AS BIGINT) AS orders
         FROM cal c LEFT JOIN d ON d.order_date = c.order_date)
SELECT order_date, weekday, orders, AVG(orders) OVER (PARTITION BY weekday) AS weekday_mean,
       orders / NULLIF(AVG(orders) OVER (PARTITION BY weekday), 0) AS ratio_to_weekday_mean
FROM days
"""

RETURN_SIGN_PROFILE_SQL = """
SELECT 'reason' AS dimension, return_reason_code AS value, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE return_qty < 0) AS negative_rows,
       COUNT(*) FILTER (WHERE return_qty < 0) / COUNT(*) AS negative_share
FROM returns_credit_notes GROUP BY return_reason_code
UNION ALL
SELECT 'disposition', disposition, COUNT(*), COUNT(*) FILTER (WHERE return_qty < 0),
       COUNT(*) FILTER (WHERE return_qty < 0) / COUNT(*)
FROM returns_credit_notes GROUP BY disposition
"""

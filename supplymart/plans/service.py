"""Jobs on service commitments and losses: cases, fiscal quarters, returns, excursions, cost to serve,
unusable rows and doubtful matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplymart.operators import excursions, losses, quarantine, review, service
from supplymart.plans import core, freight
from supplymart.plans.changes import SERVICE_OUTLETS
from supplymart.plans.listings import PriceGapRun
from supplymart.sources.marts import MartBuild, mart_root
from supplymart.sources.tables import Tables

QUARTERLY_SERVICE = "service_by_fiscal_quarter"
UNUSABLE_ROWS = "unusable_rows"


def _publish(spark: SparkSession, base_dir: str, name: str, rows: DataFrame) -> DataFrame:
    """Replace mart ``name`` and read it back."""
    with MartBuild(spark, mart_root(spark, base_dir)) as build:
        build.write(name, rows)
    return build.read(name)


def fill_rate_by_outlet_cases(spark: SparkSession, base_dir: str,
                              period: tuple[str, str] | None = None) -> DataFrame:
    """Fill rate per outlet in cases, as committed to customers, beside the rate in eaches."""
    t = Tables(spark, base_dir)
    return service.fill_rate_by_outlet_cases(t.order_lines, t.order_headers, t.outlets, period)


def build_quarterly_service_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write service per fiscal quarter for the network, its regions, warehouses, routes and outlets."""
    t = Tables(spark, base_dir)
    return _publish(spark, base_dir, QUARTERLY_SERVICE, service.service_by_quarter(
        t.order_lines, t.order_headers, t.outlets, t.deliveries, t.regions))


def returns_share_of_dispatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Returned over dispatched value per ABC class, with the leading return reason."""
    t = Tables(spark, base_dir)
    return losses.returns_share_of_dispatch(t.returns_credit_notes, t.products, t.order_lines, t.deliveries)


def cold_chain_return_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether orders with a temperature excursion have more of their value returned."""
    t = Tables(spark, base_dir)
    return losses.cold_chain_return_impact(t.deliveries, t.order_lines, t.products, t.returns_credit_notes)


def cost_to_serve_by_outlet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billed freight and returns of every outlet against the value dispatched to it."""
    t = Tables(spark, base_dir)
    return losses.cost_to_serve_by_outlet(t.outlets, t.order_headers, t.order_lines, t.deliveries,
                                          t.returns_credit_notes, freight.freight_cost_by_warehouse(spark, base_dir))


def diagnose_excursion_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which vendors, routes, warehouses, months and order types the excursion flag follows."""
    t = Tables(spark, base_dir)
    return excursions.diagnose_excursion_flag(t.deliveries, t.warehouses, t.order_lines, t.products)


def quarantine_unusable_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every raw row that the metrics lose or count twice to mart ``unusable_rows``.

    The mart also holds each row whole, as JSON; the raw tables stay as they are.
    """
    t = Tables(spark, base_dir)
    return _publish(spark, base_dir, UNUSABLE_ROWS, quarantine.unusable_rows(
        t.outlets, t.products, t.order_headers, t.order_lines, t.deliveries, t.returns_credit_notes)).drop("raw_row")


def match_review_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate products of every listing whose match is in doubt, ranked."""
    run = PriceGapRun(Tables(spark, base_dir))
    return review.match_review_queue(run.listings, run.matches, run.gaps, run.tables.products)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.

_COUNTED_LINES = f"""
  SELECT l.*, h.order_date, o.outlet_id, o.outlet_code, o.outlet_name, o.region_id,
         CASE qty_uom WHEN 'EACH' THEN ordered_qty WHEN 'CASE' THEN ordered_qty * case_pack_at_order END AS ordered,
         CASE qty_uom WHEN 'EACH' THEN delivered_qty WHEN 'CASE' THEN delivered_qty * case_pack_at_order END AS delivered
  FROM order_lines l JOIN order_headers h USING (order_id) JOIN ({SERVICE_OUTLETS}) o USING (outlet_id)
  WHERE order_status <> 'CANCELLED'"""

FILL_RATE_BY_OUTLET_CASES_SQL = f"""
WITH c AS (
  SELECT *, CASE qty_uom WHEN 'CASE' THEN ordered_qty WHEN 'EACH' THEN ordered_qty / nullif(case_pack_at_order, 0) END AS oc,
         CASE qty_uom WHEN 'CASE' THEN delivered_qty WHEN 'EACH' THEN delivered_qty / nullif(case_pack_at_order, 0) END AS dc
  FROM ({_COUNTED_LINES}))
SELECT outlet_id, outlet_code, outlet_name, SUM(oc) AS total_ordered_cases, SUM(dc) AS total_delivered_cases,
       SUM(dc) / nullif(SUM(oc), 0) AS fill_rate_cases, COUNT(*) - COUNT(oc) AS lines_without_cases,
       SUM(delivered) / nullif(SUM(ordered), 0) AS fill_rate_eaches
FROM c GROUP BY ALL
"""

_FISCAL_QUARTER = """'Q' || ((month(order_date) + 8) % 12 // 3 + 1) || ' FY' ||
         lpad(CAST((year(order_date) + CAST(month(order_date) >= 4 AS INT)) % 100 AS VARCHAR), 2, '0')"""

SERVICE_BY_QUARTER_SQL = f"""
WITH l AS (SELECT *, {_FISCAL_QUARTER} AS fiscal_quarter FROM ({_COUNTED_LINES})),
stops AS (SELECT DISTINCT order_id, 'WAREHOUSE' AS level, warehouse_id AS member_id FROM deliveries
          UNION SELECT order_id, 'ROUTE', route_id FROM deliveries),
fill AS (
  SELECT fiscal_quarter, 'NETWORK' AS level, 0 AS member_id, ordered, delivered FROM l
  UNION ALL SELECT fiscal_quarter, 'REGION', region_id, ordered, delivered FROM l
  UNION ALL SELECT fiscal_quarter, 'OUTLET', outlet_id, ordered, delivered FROM l
  UNION ALL SELECT fiscal_quarter, level, member_id, ordered, delivered FROM l JOIN stops USING (order_id)),
d AS (
  SELECT {_FISCAL_QUARTER} AS fiscal_quarter, delivery_id, warehouse_id, route_id, outlet_id, o.region_id,
         delivery_status = 'DELIVERED' AND delay_minutes <= 60 AS good, delivery_status = 'DELIVERED' AND delay_minutes <= 0 AS strict
  FROM deliveries JOIN order_headers USING (order_id) JOIN ({SERVICE_OUTLETS}) o USING (outlet_id)
  JOIN regions r ON r.region_id = o.region_id),
otif AS (
  SELECT fiscal_quarter, 'NETWORK' AS level, 0 AS member_id, delivery_id, good, strict FROM d
  UNION ALL SELECT fiscal_quarter, 'REGION', region_id, delivery_id, good, strict FROM d
  UNION ALL SELECT fiscal_quarter, 'WAREHOUSE', warehouse_id, delivery_id, good, strict FROM d
  UNION ALL SELECT fiscal_quarter, 'ROUTE', route_id, delivery_id, good, strict FROM d
  UNION ALL SELECT fiscal_quarter, 'OUTLET', outlet_id, delivery_id, good, strict FROM d),
f AS (SELECT fiscal_quarter, level, member_id, CAST(SUM(ordered) AS BIGINT) AS o, CAST(SUM(delivered) AS BIGINT) AS s
      FROM fill WHERE member_id IS NOT NULL GROUP BY ALL),
t AS (SELECT fiscal_quarter, level, member_id, COUNT(DISTINCT delivery_id) AS n, COUNT(*) FILTER (good) AS g,
             COUNT(*) FILTER (strict) AS st FROM otif WHERE member_id IS NOT NULL GROUP BY ALL)
SELECT fiscal_quarter, level, member_id, o AS total_ordered_eaches, s AS total_delivered_eaches, s / nullif(o, 0) AS fill_rate_eaches,
       n AS total_deliveries, g / n AS otif_rate_60min_grace, st / n AS otif_rate_strict
FROM f FULL JOIN t USING (fiscal_quarter, level, member_id)
"""

RETURNS_SHARE_OF_DISPATCH_SQL = """
WITH d AS (SELECT abc_class, SUM(line_value_inr) AS v FROM order_lines JOIN products USING (product_id)
           WHERE order_id IN (SELECT order_id FROM deliveries) GROUP BY ALL),
reasons AS (SELECT abc_class, return_reason_code AS reason, SUM(credit_note_value_inr) AS v
            FROM returns_credit_notes JOIN products USING (product_id) GROUP BY ALL),
r AS (SELECT abc_class, SUM(v) AS v,
             first(reason ORDER BY v DESC, reason) FILTER (reason IS NOT NULL AND v IS NOT NULL) AS lead_reason FROM reasons GROUP BY ALL)
SELECT coalesce(d.abc_class, r.abc_class) AS abc_class, d.v AS dispatched_value_inr, r.v AS returned_value_inr,
       r.v / nullif(d.v, 0) AS returns_share, lead_reason AS leading_reason_code
FROM d FULL JOIN r ON d.abc_class IS NOT DISTINCT FROM r.abc_class
"""

COLD_CHAIN_RETURN_IMPACT_SQL = """
WITH o AS (SELECT order_id, coalesce(bool_or(temperature_excursion_flag = 1), false) AS had_excursion FROM deliveries GROUP BY ALL),
v AS (SELECT order_id, product_id, line_value_inr AS d, NULL AS r FROM order_lines
      UNION ALL SELECT order_id, product_id, NULL, credit_note_value_inr FROM returns_credit_notes)
SELECT is_chilled, had_excursion, SUM(d) AS dispatched_value_inr, SUM(r) AS returned_value_inr,
       SUM(r) / nullif(SUM(d), 0) AS returns_share
FROM v JOIN o USING (order_id) JOIN products USING (product_id) GROUP BY ALL
"""

COST_TO_SERVE_BY_OUTLET_SQL = f"""
WITH rates AS ({freight.FREIGHT_COST_BY_WAREHOUSE_SQL}),
kept AS ({SERVICE_OUTLETS}),
sold AS (SELECT outlet_id, SUM(line_value_inr) AS v FROM order_lines JOIN order_headers USING (order_id)
         WHERE order_id IN (SELECT order_id FROM deliveries) GROUP BY ALL),
moved AS (
  SELECT h.outlet_id, SUM(freight_cost_per_delivered_each_inr * CASE qty_uom WHEN 'EACH' THEN delivered_qty
                          WHEN 'CASE' THEN delivered_qty * case_pack_at_order END) AS f
  FROM deliveries d JOIN order_headers h USING (order_id) LEFT JOIN order_lines l ON l.order_id = d.order_id
  LEFT JOIN rates r ON r.warehouse_id = d.warehouse_id GROUP BY ALL),
back AS (SELECT outlet_id, SUM(credit_note_value_inr) AS v FROM returns_credit_notes JOIN order_headers USING (order_id) GROUP BY ALL)
SELECT outlet_id, outlet_code, region_id, sold.v AS dispatched_value_inr, f AS freight_inr, back.v AS returned_value_inr,
       (coalesce(f, 0) + coalesce(CAST(back.v AS DOUBLE), 0)) / nullif(CAST(sold.v AS DOUBLE), 0) AS cost_share
FROM kept JOIN moved USING (outlet_id) LEFT JOIN sold USING (outlet_id) LEFT JOIN back USING (outlet_id)
"""

DIAGNOSE_EXCURSION_FLAG_SQL = """
WITH chilled AS (SELECT order_id, CAST(bool_or(coalesce(is_chilled = 1, false)) AS INT) AS has_chilled_item
                 FROM order_lines JOIN products USING (product_id) GROUP BY ALL),
d AS (SELECT DISTINCT ON (delivery_id) d.*, w.temp_monitoring, c.has_chilled_item, left(planned_arrival, 7) AS planned_month
      FROM deliveries d LEFT JOIN warehouses w ON w.warehouse_id = d.warehouse_id LEFT JOIN chilled c ON c.order_id = d.order_id
      WHERE temperature_excursion_flag IS NOT NULL),
a AS (SELECT 'telematics_vendor' AS attribute, telematics_vendor AS value, temperature_excursion_flag AS flag FROM d
      UNION ALL SELECT 'route_id', CAST(route_id AS VARCHAR), temperature_excursion_flag FROM d
      UNION ALL SELECT 'warehouse_id', CAST(warehouse_id AS VARCHAR), temperature_excursion_flag FROM d
      UNION ALL SELECT 'temp_monitoring', temp_monitoring, temperature_excursion_flag FROM d
      UNION ALL SELECT 'planned_month', planned_month, temperature_excursion_flag FROM d
      UNION ALL SELECT 'has_chilled_item', CAST(has_chilled_item AS VARCHAR), temperature_excursion_flag FROM d),
c AS (SELECT attribute, value, COUNT(*) AS n, COUNT(*) FILTER (flag = 1) AS x FROM a GROUP BY ALL),
t AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (temperature_excursion_flag = 1) AS x FROM d)
SELECT attribute, value, c.n AS deliveries, c.x AS excursions, c.n * t.x / t.n AS expected_excursions,
       round((c.x - c.n * t.x / t.n) / nullif(sqrt(c.n * t.x / t.n * (1 - t.x / t.n) * (1 - c.n / t.n)), 0), 6) AS deviation
FROM c, t
"""

UNUSABLE_ROWS_SQL = f"""
WITH times AS ({core.PARSE_ORDER_TIMES_SQL}), arrivals AS ({core.PARSE_DELIVERY_TIMES_SQL}),
l AS (SELECT *, CASE qty_uom WHEN 'EACH' THEN ordered_qty WHEN 'CASE' THEN ordered_qty * case_pack_at_order END AS eaches FROM order_lines),
rows AS (
  SELECT 'order_headers' AS table_name, order_id AS row_id, order_value_gross_inr AS v, [
    CASE WHEN outlet_id NOT IN (SELECT outlet_id FROM outlets) THEN 'unknown_outlet' END,
    CASE WHEN order_id IN (SELECT order_id FROM times WHERE created_at_parsed IS NULL) THEN 'unreadable_time' END] AS reasons,
    1 AS copies FROM order_headers
  UNION ALL SELECT 'order_lines', order_line_id, line_value_inr, [
    CASE WHEN order_id NOT IN (SELECT order_id FROM order_headers) THEN 'unknown_order' END,
    CASE WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product' END,
    CASE WHEN eaches IS NULL THEN 'no_eaches' END,
    CASE WHEN COUNT(*) OVER (PARTITION BY order_line_id) > 1 THEN 'repeated_row' END],
    COUNT(*) OVER (PARTITION BY order_line_id) FROM l
  UNION ALL SELECT 'deliveries', delivery_id, NULL, [
    CASE WHEN order_id NOT IN (SELECT order_id FROM order_headers) THEN 'unknown_order' END,
    CASE WHEN delivery_id IN (SELECT delivery_id FROM arrivals WHERE actual_arrival IS NOT NULL AND actual_arrival_parsed IS NULL)
         THEN 'unreadable_time' END,
    CASE WHEN COUNT(*) OVER (PARTITION BY delivery_id) > 1 THEN 'repeated_row' END],
    COUNT(*) OVER (PARTITION BY delivery_id) FROM deliveries
  UNION ALL SELECT 'returns_credit_notes', credit_note_id, credit_note_value_inr, [
    CASE WHEN order_id NOT IN (SELECT order_id FROM order_headers) THEN 'unknown_order' END,
    CASE WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product' END,
    CASE WHEN COUNT(*) OVER (PARTITION BY credit_note_id) > 1 THEN 'repeated_row' END],
    COUNT(*) OVER (PARTITION BY credit_note_id) FROM returns_credit_notes)
SELECT DISTINCT table_name, row_id, reason, copies, v AS value_inr
FROM (SELECT table_name, row_id, unnest(reasons) AS reason, copies, v FROM rows) WHERE reason IS NOT NULL
"""

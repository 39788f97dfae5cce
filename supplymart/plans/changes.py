"""Jobs that follow changes: daily service kept current, fill-rate drivers, the price audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.operators import changes, reports
from supplymart.sources.dated_table import DatedTable, Range
from supplymart.sources.marts import mart_root
from supplymart.sources.tables import Tables

DAILY_SERVICE = ("order_date date, outlet_id bigint, total_ordered_eaches bigint, total_delivered_eaches bigint, "
                 "fill_rate_eaches double, total_deliveries bigint, otif_rate_60min_grace double")


def refresh_daily_outlet_service(spark: SparkSession, base_dir: str, between: Range = (None, None)) -> DataFrame:
    """Rebuild the stored daily service of the order dates ``between`` (half-open) and return the whole table.

    One row per order date and outlet with fill rate or on-time-in-full. Other dates
    stay as they are, so after new orders or late deliveries only their dates need
    a run. Runs may cover the dates in any split and order, and again.
    """
    t = Tables(spark, base_dir)
    start, end = between
    orders = t.order_headers.filter("order_date is not null")
    if start is not None:
        orders = orders.filter(F.col("order_date") >= F.lit(start).cast("date"))
    if end is not None:
        orders = orders.filter(F.col("order_date") < F.lit(end).cast("date"))
    table = DatedTable(spark, f"{mart_root(spark, base_dir)}/daily_outlet_service", DAILY_SERVICE, "order_date")
    table.replace(reports.daily_outlet_service(t.order_lines, orders, t.outlets, t.deliveries), between)
    return table.read()


def fill_rate_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contribution of each category, product and outlet to every region's weekly fill-rate change."""
    t = Tables(spark, base_dir)
    return changes.fill_rate_change_drivers(t.order_lines, t.order_headers, t.outlets, t.products).select(
        "region_id", "week_start", "dimension", "member", "previous_fill_rate", "fill_rate", "contribution")


def price_change_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every price change of the catalogue or the change log, and whether both agree."""
    t = Tables(spark, base_dir)
    return changes.price_change_audit(t.product_price_history, t.price_changes)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.

SERVICE_OUTLETS = "SELECT * FROM outlets WHERE is_deleted = 0 AND NOT starts_with(outlet_code, 'TST')"

_LINE_EACHES = """
    SELECT order_id, product_id,
           CASE qty_uom WHEN 'EACH' THEN ordered_qty WHEN 'CASE' THEN ordered_qty * case_pack_at_order END AS ordered,
           CASE qty_uom WHEN 'EACH' THEN delivered_qty WHEN 'CASE' THEN delivered_qty * case_pack_at_order END AS delivered
    FROM order_lines"""

DAILY_OUTLET_SERVICE_SQL = f"""
WITH kept AS ({SERVICE_OUTLETS}),
fill AS (
  SELECT order_date, outlet_id, CAST(SUM(ordered) AS BIGINT) AS ordered, CAST(SUM(delivered) AS BIGINT) AS delivered
  FROM ({_LINE_EACHES}) JOIN order_headers USING (order_id) JOIN kept USING (outlet_id)
  WHERE order_status <> 'CANCELLED' GROUP BY ALL),
otif AS (
  SELECT order_date, outlet_id, COUNT(DISTINCT delivery_id) AS n,
         COUNT(*) FILTER (delivery_status = 'DELIVERED' AND delay_minutes <= 60) AS good
  FROM deliveries JOIN order_headers USING (order_id) JOIN kept USING (outlet_id) GROUP BY ALL)
SELECT order_date, outlet_id, ordered AS total_ordered_eaches, delivered AS total_delivered_eaches,
       delivered / nullif(ordered, 0) AS fill_rate_eaches, n AS total_deliveries, good / n AS otif_rate_60min_grace
FROM fill FULL JOIN otif USING (order_date, outlet_id)
"""

FILL_RATE_CHANGE_DRIVERS_SQL = f"""
WITH sold AS (
  SELECT region_id, CAST(date_trunc('week', order_date) AS DATE) AS week, outlet_id, l.product_id, category,
         coalesce(ordered, 0) AS ordered, coalesce(delivered, 0) AS delivered
  FROM ({_LINE_EACHES}) l JOIN order_headers USING (order_id) JOIN ({SERVICE_OUTLETS}) USING (outlet_id)
  LEFT JOIN products p ON p.product_id = l.product_id WHERE order_status <> 'CANCELLED'),
totals AS (SELECT region_id, week, SUM(ordered) AS ordered, SUM(delivered) AS delivered FROM sold GROUP BY ALL),
weeks AS (
  SELECT a.region_id, a.week, b.week AS last_week, a.ordered, b.ordered AS last_ordered,
         b.delivered / b.ordered AS previous_fill_rate, a.delivered / a.ordered AS fill_rate
  FROM totals a JOIN totals b ON a.region_id = b.region_id AND a.week = b.week + 7 WHERE a.ordered > 0 AND b.ordered > 0),
members AS (
  SELECT region_id, week, 'category' AS dimension, category AS member, ordered - delivered AS missed FROM sold
  UNION ALL SELECT region_id, week, 'product', CAST(product_id AS VARCHAR), ordered - delivered FROM sold
  UNION ALL SELECT region_id, week, 'outlet', CAST(outlet_id AS VARCHAR), ordered - delivered FROM sold)
SELECT w.region_id, w.week AS week_start, dimension, member, previous_fill_rate, fill_rate,
       SUM(CASE WHEN m.week = w.last_week THEN missed / last_ordered ELSE -missed / w.ordered END) AS contribution
FROM weeks w JOIN members m ON m.region_id = w.region_id AND m.week IN (w.week, w.last_week) GROUP BY ALL
"""

PRICE_CHANGE_AUDIT_SQL = """
WITH w AS (SELECT product_id, effective_from, COUNT(*) AS n, list(mrp_inr) AS prices FROM product_price_history GROUP BY ALL),
e AS (SELECT product_id, effective_from, COUNT(*) AS n, list(mrp) FILTER (currency = 'INR') AS prices,
             bool_or(change_reason IS NOT NULL) AS has_reason FROM price_changes GROUP BY ALL)
SELECT product_id, effective_from, coalesce(w.n, 0) AS price_windows, coalesce(e.n, 0) AS log_entries,
       CASE WHEN e.n IS NULL THEN 'NOT_LOGGED' WHEN w.n IS NULL THEN 'NOT_APPLIED'
            WHEN coalesce(list_has_any(w.prices, e.prices), false) THEN 'AGREES' ELSE 'DIFFERS' END AS audit_status,
       coalesce(has_reason, false) AS has_reason
FROM w FULL JOIN e USING (product_id, effective_from)
"""

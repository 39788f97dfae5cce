"""Jobs over the stored carrier API responses and the freight reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.functions.checks import check_row
from supplymart.operators import freight, metrics
from supplymart.operators.cleaning import normalize_invoices as normalize_invoice_records
from supplymart.sources import api_pages
from supplymart.sources.tables import Tables

DATE_FROM = "2025-01-01"
DATE_TO = "2026-06-30"


def read_invoice_pages(spark: SparkSession, base_dir: str, date_from: str | None = DATE_FROM,
                       date_to: str | None = DATE_TO) -> DataFrame:
    """One row per invoice record occurrence in successful invoice responses."""
    return api_pages.read_invoice_pages(Tables(spark, base_dir).api_pages, date_from, date_to)


def read_carriers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The carrier dimension from the latest carrier responses."""
    return api_pages.read_carriers(Tables(spark, base_dir).api_pages)


def normalize_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice records in rupees and local time, repeats kept."""
    records = api_pages.read_invoice_pages(Tables(spark, base_dir).api_pages, DATE_FROM, DATE_TO)
    return normalize_invoice_records(records).select(
        "response_id", "invoice_id", "amount", "amount_inr", "detention_charge",
        "detention_charge_inr", "created_at_utc", "created_at_ist", "invoice_date")


def freight_invoices(spark: SparkSession, base_dir: str, date_from: str | None = DATE_FROM,
                     date_to: str | None = DATE_TO) -> DataFrame:
    """The freight invoice table: one row per invoice id from its latest response."""
    return freight.freight_invoices(Tables(spark, base_dir).api_pages, date_from, date_to).select(
        *freight.FREIGHT_INVOICE_COLUMNS)


def freight_cost_by_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billed freight per warehouse with freight per delivered each."""
    t = Tables(spark, base_dir)
    return metrics.freight_cost_by_warehouse(
        t.warehouses, freight.freight_invoices(t.api_pages, DATE_FROM, DATE_TO), t.deliveries,
        t.order_lines)


def _proxy(t: Tables) -> DataFrame:
    return metrics.freight_proxy_by_warehouse(t.deliveries, t.order_lines)


def check_freight_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data check: warehouses without a billed freight cost per each."""
    return check_freight_coverage_rows(freight_cost_by_warehouse(spark, base_dir))


def check_freight_coverage_rows(billed: DataFrame) -> DataFrame:
    missing = F.count_if(F.col("freight_cost_per_delivered_each_inr").isNull())
    return billed.agg(*check_row("freight_cost_missing", "all", missing, F.count(F.lit(1))))


def freight_with_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per warehouse freight per each: billed for all, or the fuel proxy for all."""
    t = Tables(spark, base_dir)
    return freight.freight_with_fallback(freight_cost_by_warehouse(spark, base_dir), _proxy(t))


def carrier_freight_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billed freight and counts per carrier and invoice status."""
    t = Tables(spark, base_dir)
    return freight.carrier_freight_summary(freight.freight_invoices(t.api_pages, DATE_FROM, DATE_TO),
                                           api_pages.read_carriers(t.api_pages))


def freight_by_route_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billed freight per route beside the fuel proxy of its deliveries."""
    t = Tables(spark, base_dir)
    return freight.freight_by_route_reconciliation(
        freight.freight_invoices(t.api_pages, DATE_FROM, DATE_TO), t.deliveries)


def warehouse_service_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per warehouse lateness and excursions beside billed and proxy freight per each."""
    t = Tables(spark, base_dir)
    return freight.warehouse_service_cost(t.warehouses, t.deliveries,
                                          freight_cost_by_warehouse(spark, base_dir), _proxy(t))


def network_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean delivery delay and the spread of billed freight per each across warehouses."""
    t = Tables(spark, base_dir)
    return freight.network_summary(t.deliveries, freight_cost_by_warehouse(spark, base_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.

_INVOICE_RECORDS = """
WITH pages AS (
  SELECT response_id, fetched_at, body::JSON AS j FROM api_pages
  WHERE endpoint = '/v1/freight_invoices' AND http_status = 200 AND json_valid(body)),
arr AS (
  SELECT response_id, fetched_at,
    CASE WHEN json_array_length(j->'invoices') > 0 THEN j->'invoices'
         WHEN json_array_length(j->'results') > 0 THEN j->'results'
         WHEN json_array_length(j->'data') > 0 THEN j->'data' END AS a
  FROM pages),
rec AS (
  SELECT response_id, fetched_at, r.value AS r, r.key AS pos
  FROM arr, json_each(arr.a) AS r WHERE arr.a IS NOT NULL),
flat AS (
  SELECT response_id, fetched_at, CAST(pos AS BIGINT) AS pos,
    r->>'invoice_id' AS invoice_id, r->>'carrier_id' AS carrier_id,
    r->>'carrier_name' AS carrier_name, r->>'warehouse_code' AS warehouse_code,
    r->>'route_code' AS route_code, TRY_CAST(r->>'invoice_date' AS DATE) AS invoice_date,
    TRY_CAST(r->>'service_date' AS DATE) AS service_date, TRY_CAST(r->>'amount' AS BIGINT) AS amount,
    r->>'currency' AS currency, TRY_CAST(r->>'fuel_surcharge_pct' AS DOUBLE) AS fuel_surcharge_pct,
    TRY_CAST(r->>'detention_charge' AS BIGINT) AS detention_charge,
    TRY_CAST(r->>'distance_km' AS DOUBLE) AS distance_km,
    TRY_CAST(r->>'weight_kg' AS DOUBLE) AS weight_kg,
    TRY_CAST(r->>'temperature_controlled' AS BOOLEAN) AS temperature_controlled,
    r->>'status' AS status, r->>'created_at_utc' AS created_at_utc
  FROM rec)
"""

READ_INVOICE_PAGES_SQL = _INVOICE_RECORDS + """
SELECT response_id, fetched_at, invoice_id, carrier_id, carrier_name, warehouse_code, route_code,
       invoice_date, service_date, amount, currency, fuel_surcharge_pct, detention_charge,
       distance_km, weight_kg, temperature_controlled, status, created_at_utc
FROM flat WHERE invoice_date BETWEEN DATE '2025-01-01' AND DATE '2026-06-30'
"""

_IST = r"""CASE WHEN regexp_full_match(created_at_utc, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
  THEN try_strptime(created_at_utc, '%Y-%m-%dT%H:%M:%SZ') + INTERVAL 330 MINUTE END"""

NORMALIZE_INVOICES_SQL = _INVOICE_RECORDS + f"""
SELECT response_id, invoice_id, amount, CAST(amount / 100 AS DECIMAL(18,2)) AS amount_inr,
       detention_charge, CAST(detention_charge / 100 AS DECIMAL(18,2)) AS detention_charge_inr,
       created_at_utc, {_IST} AS created_at_ist, invoice_date
FROM flat WHERE invoice_date BETWEEN DATE '2025-01-01' AND DATE '2026-06-30'
"""

_LATEST_INVOICES = _INVOICE_RECORDS + f""",
latest AS (
  SELECT * FROM flat WHERE invoice_date BETWEEN DATE '2025-01-01' AND DATE '2026-06-30'
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY fetched_at DESC, response_id DESC,
                                                              pos DESC) = 1),
inv AS (
  SELECT invoice_id, carrier_id, carrier_name, warehouse_code, route_code, invoice_date, service_date,
         amount, CAST(amount / 100 AS DECIMAL(18,2)) AS amount_inr, currency, fuel_surcharge_pct,
         detention_charge, CAST(detention_charge / 100 AS DECIMAL(18,2)) AS detention_charge_inr,
         distance_km, weight_kg, temperature_controlled, status, created_at_utc,
         {_IST} AS created_at_ist
  FROM latest)
"""

FREIGHT_INVOICES_SQL = _LATEST_INVOICES + "SELECT * FROM inv"

READ_CARRIERS_SQL = """
WITH pages AS (
  SELECT response_id, fetched_at, body::JSON AS j FROM api_pages
  WHERE endpoint = '/v1/carriers' AND http_status = 200 AND json_valid(body)),
arr AS (
  SELECT response_id, fetched_at,
    CASE WHEN json_type(j) = 'ARRAY' THEN j
         ELSE coalesce(j->'carriers', j->'results', j->'data') END AS a
  FROM pages),
rec AS (SELECT response_id, fetched_at, CAST(r.key AS BIGINT) AS pos, r.value AS c
        FROM arr, json_each(arr.a) AS r WHERE arr.a IS NOT NULL),
latest AS (SELECT * FROM rec QUALIFY row_number() OVER (
             PARTITION BY c->>'carrier_id' ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1)
SELECT c->>'carrier_id' AS carrier_id, c->>'name' AS name, c->>'mode' AS mode,
       TRY_CAST(c->>'reefer_capable' AS BOOLEAN) AS reefer_capable,
       TRY_CAST(c->>'sla_hours' AS INTEGER) AS sla_hours,
       CAST(c->'regions' AS VARCHAR[]) AS regions,
       array_to_string(CAST(c->'regions' AS VARCHAR[]), ', ') AS regions_text
FROM latest
"""

_EACHES_PER_ORDER = """
  SELECT order_id, SUM(CASE qty_uom WHEN 'EACH' THEN delivered_qty
                                    WHEN 'CASE' THEN delivered_qty * case_pack_at_order END) AS de
  FROM order_lines GROUP BY order_id"""

FREIGHT_COST_BY_WAREHOUSE_SQL = _LATEST_INVOICES + f""",
billed AS (SELECT warehouse_code, SUM(amount_inr) AS total_freight_cost_inr,
                  SUM(detention_charge_inr) AS total_detention_inr, COUNT(*) AS invoice_count
           FROM inv GROUP BY warehouse_code),
lines AS (SELECT d.warehouse_id, l.delivered_qty, l.qty_uom, l.case_pack_at_order
          FROM deliveries d JOIN order_lines l ON l.order_id = d.order_id),
eaches AS (SELECT warehouse_id, CAST(SUM(CASE qty_uom WHEN 'EACH' THEN delivered_qty
                  WHEN 'CASE' THEN delivered_qty * case_pack_at_order END) AS BIGINT) AS e
           FROM lines GROUP BY warehouse_id)
SELECT w.warehouse_id, w.warehouse_code, w.warehouse_name, b.total_freight_cost_inr,
       b.total_detention_inr, b.invoice_count, e.e AS total_delivered_eaches,
       CAST(b.total_freight_cost_inr AS DOUBLE) / NULLIF(e.e, 0) AS freight_cost_per_delivered_each_inr
FROM warehouses w LEFT JOIN billed b ON b.warehouse_code = w.warehouse_code
LEFT JOIN eaches e ON e.warehouse_id = w.warehouse_id
"""

CHECK_FREIGHT_COVERAGE_SQL = f"""
WITH f AS ({FREIGHT_COST_BY_WAREHOUSE_SQL})
SELECT 'freight_cost_missing' AS "check", 'all' AS "group",
       COUNT(*) FILTER (WHERE freight_cost_per_delivered_each_inr IS NULL) AS failed,
       COUNT(*) AS total,
       COUNT(*) FILTER (WHERE freight_cost_per_delivered_each_inr IS NULL) / NULLIF(COUNT(*), 0) AS rate,
       COUNT(*) FILTER (WHERE freight_cost_per_delivered_each_inr IS NULL) > 0 AS warn
FROM f
"""

CARRIER_FREIGHT_SUMMARY_SQL = _LATEST_INVOICES + f""",
car AS ({READ_CARRIERS_SQL})
SELECT i.carrier_id, i.status, any_value(car.name) AS carrier_name, COUNT(*) AS invoice_count,
       SUM(i.amount_inr) AS total_amount_inr, SUM(i.detention_charge_inr) AS total_detention_inr,
       COUNT(*) FILTER (WHERE i.temperature_controlled) AS reefer_invoice_count,
       AVG(i.fuel_surcharge_pct) AS avg_fuel_surcharge_pct
FROM inv i LEFT JOIN car ON car.carrier_id = i.carrier_id
GROUP BY i.carrier_id, i.status
"""

FREIGHT_BY_ROUTE_RECONCILIATION_SQL = _LATEST_INVOICES + r""",
b AS (SELECT CAST(regexp_extract(route_code, '^RT(\d+)$', 1) AS BIGINT) AS route_id,
             COUNT(*) AS invoice_count, SUM(amount_inr) AS billed_amount_inr
      FROM inv WHERE regexp_full_match(route_code, 'RT\d+') GROUP BY 1),
dd AS (SELECT DISTINCT route_id, delivery_id, fuel_cost_inr FROM deliveries),
p AS (SELECT route_id, COUNT(*) AS deliveries, SUM(fuel_cost_inr) AS proxy_fuel_inr
      FROM dd GROUP BY route_id)
SELECT coalesce(b.route_id, p.route_id) AS route_id, b.invoice_count, b.billed_amount_inr,
       p.deliveries, p.proxy_fuel_inr,
       CAST(b.billed_amount_inr AS DOUBLE) / NULLIF(p.proxy_fuel_inr, 0) AS billed_to_proxy_ratio
FROM b FULL JOIN p ON b.route_id = p.route_id
"""

_PROXY_PER_EACH = """
  SELECT a.warehouse_id, CAST(b.fuel AS DOUBLE) / NULLIF(a.eaches, 0) AS proxy
  FROM (SELECT d.warehouse_id, SUM(CASE l.qty_uom WHEN 'EACH' THEN l.delivered_qty
                                   WHEN 'CASE' THEN l.delivered_qty * l.case_pack_at_order END) AS eaches
        FROM deliveries d JOIN order_lines l ON l.order_id = d.order_id GROUP BY d.warehouse_id) a
  JOIN (SELECT warehouse_id, SUM(fuel_cost_inr) AS fuel
        FROM (SELECT DISTINCT d.delivery_id, d.warehouse_id, d.fuel_cost_inr
              FROM deliveries d WHERE d.order_id IN (SELECT order_id FROM order_lines))
        GROUP BY warehouse_id) b
    ON a.warehouse_id IS NOT DISTINCT FROM b.warehouse_id"""

FREIGHT_WITH_FALLBACK_SQL = f"""
WITH f AS ({FREIGHT_COST_BY_WAREHOUSE_SQL}), p AS ({_PROXY_PER_EACH}),
flag AS (SELECT bool_or(total_freight_cost_inr IS NOT NULL) AS billed FROM f)
SELECT f.warehouse_id, f.warehouse_code,
       CASE WHEN flag.billed THEN 'billed' ELSE 'proxy' END AS cost_source,
       CASE WHEN flag.billed THEN f.freight_cost_per_delivered_each_inr ELSE p.proxy END
         AS cost_per_delivered_each_inr
FROM f CROSS JOIN flag LEFT JOIN p ON p.warehouse_id = f.warehouse_id
"""

WAREHOUSE_SERVICE_COST_SQL = f"""
WITH f AS ({FREIGHT_COST_BY_WAREHOUSE_SQL}), p AS ({_PROXY_PER_EACH}),
s AS (SELECT warehouse_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE delay_minutes > 120) AS late,
             SUM(temperature_excursion_flag) AS exc
      FROM deliveries GROUP BY warehouse_id)
SELECT w.warehouse_id, w.warehouse_code, CAST(coalesce(s.n, 0) AS BIGINT) AS delivery_rows,
       CAST(s.late AS DOUBLE) / NULLIF(s.n, 0) AS late_share,
       100.0 * coalesce(s.exc, 0) / NULLIF(s.n, 0) AS excursions_per_100,
       f.freight_cost_per_delivered_each_inr AS billed_per_each, p.proxy AS proxy_per_each
FROM warehouses w LEFT JOIN s ON s.warehouse_id = w.warehouse_id
LEFT JOIN f ON f.warehouse_id = w.warehouse_id LEFT JOIN p ON p.warehouse_id = w.warehouse_id
"""

NETWORK_SUMMARY_SQL = f"""
WITH f AS ({FREIGHT_COST_BY_WAREHOUSE_SQL})
SELECT (SELECT AVG(delay_minutes) FROM deliveries) AS mean_delay_minutes,
       MIN(freight_cost_per_delivered_each_inr) AS min_freight_per_each,
       MAX(freight_cost_per_delivered_each_inr) AS max_freight_per_each,
       MAX(freight_cost_per_delivered_each_inr) / NULLIF(MIN(freight_cost_per_delivered_each_inr), 0) - 1
         AS freight_spread
FROM f
"""

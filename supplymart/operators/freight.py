"""Freight: the deduplicated invoice table and the reports built on it.

Invoices arrive once per response, and re-fetched responses repeat them, so
the invoice table keeps, per invoice id, the record of the latest response
(``max_by`` over ``(fetched_at, response_id, position)``). ``max_by`` is a
declarative aggregate, so Spark combines it map-side before the shuffle and
no invoice group is ever materialised in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplymart.functions.arith import money, ratio
from supplymart.operators.cleaning import normalize_invoices
from supplymart.operators.metrics import LATE_MINUTES
from supplymart.sources.api_pages import INVOICE_COLUMNS, read_invoice_pages

FREIGHT_INVOICE_COLUMNS = [
    "invoice_id", "carrier_id", "carrier_name", "warehouse_code", "route_code", "invoice_date",
    "service_date", "amount", "amount_inr", "currency", "fuel_surcharge_pct", "detention_charge",
    "detention_charge_inr", "distance_km", "weight_kg", "temperature_controlled", "status",
    "created_at_utc", "created_at_ist",
]


def latest_invoice_records(records: DataFrame) -> DataFrame:
    """One record per invoice id: the one from the latest response.

    ``records`` carries ``response_id``, ``fetched_at`` and, optionally,
    ``record_pos`` (a later position in the same response wins a tie).
    """
    order = ["fetched_at", "response_id"] + (["record_pos"] if "record_pos" in records.columns else [])
    payload = [c for c in INVOICE_COLUMNS if c != "invoice_id"]
    return (records.groupBy("invoice_id")
            .agg(F.max_by(F.struct(*payload, F.col("fetched_at").alias("last_fetched_at")),
                          F.struct(*order)).alias("r"))
            .select("invoice_id", "r.*"))


def freight_invoices(pages: DataFrame, date_from: str | None = "2025-01-01",
                     date_to: str | None = "2026-06-30") -> DataFrame:
    """The freight invoice table: latest record per invoice id, in rupees and local time."""
    records = read_invoice_pages(pages, date_from, date_to, keep_position=True)
    return normalize_invoices(latest_invoice_records(records))


def carrier_freight_summary(invoices: DataFrame, carriers: DataFrame) -> DataFrame:
    """Billed freight, detention and counts per carrier and invoice status."""
    summary = (invoices.groupBy("carrier_id", "status")
               .agg(F.count(F.lit(1)).alias("invoice_count"),
                    money(F.sum("amount_inr")).alias("total_amount_inr"),
                    money(F.sum("detention_charge_inr")).alias("total_detention_inr"),
                    F.count_if(F.col("temperature_controlled")).alias("reefer_invoice_count"),
                    F.avg("fuel_surcharge_pct").alias("avg_fuel_surcharge_pct")))
    names = carriers.select("carrier_id", F.col("name").alias("carrier_name"))
    return (summary.join(names, "carrier_id", "left")
            .select("carrier_id", "status", "carrier_name", "invoice_count", "total_amount_inr",
                    "total_detention_inr", "reefer_invoice_count", "avg_fuel_surcharge_pct"))


def freight_by_route_reconciliation(invoices: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Billed freight per route beside the driver-entered fuel of its deliveries.

    An invoice's route is the number in a route code of the exact form
    ``RT<digits>``; other codes drop out. Fuel counts once per delivery id.
    """
    route_pattern = r"^RT(\d+)\z"
    billed = (invoices
              .filter(F.col("route_code").rlike(route_pattern))
              .withColumn("route_id",
                          F.regexp_extract("route_code", route_pattern, 1).try_cast("bigint"))
              .filter(F.col("route_id").isNotNull())
              .groupBy("route_id")
              .agg(F.count(F.lit(1)).alias("invoice_count"),
                   money(F.sum("amount_inr")).alias("billed_amount_inr")))
    proxy = (deliveries.groupBy("route_id", "delivery_id")
             .agg(F.first("fuel_cost_inr", ignorenulls=True).alias("fuel"))
             .groupBy("route_id")
             .agg(F.count(F.lit(1)).alias("deliveries"),
                  money(F.sum("fuel")).alias("proxy_fuel_inr")))
    return (billed.join(proxy, "route_id", "full")
            .withColumn("billed_to_proxy_ratio", ratio(F.col("billed_amount_inr"),
                                                       F.col("proxy_fuel_inr")))
            .select("route_id", "invoice_count", "billed_amount_inr", "deliveries",
                    "proxy_fuel_inr", "billed_to_proxy_ratio"))


def freight_with_fallback(billed: DataFrame, proxy: DataFrame) -> DataFrame:
    """Billed freight per delivered each for every warehouse, or the fuel proxy for all.

    ``billed`` is the per-warehouse billed table (one row per warehouse) and
    ``proxy`` the per-warehouse fuel proxy. If any warehouse has a billed total,
    every row uses billed figures; otherwise every row uses the proxy. Sources
    are never mixed.
    """
    # The window spans the warehouse dimension (one row per warehouse), not a fact.
    any_billed = F.max(F.col("total_freight_cost_inr").isNotNull().cast("int")).over(Window.partitionBy())
    proxy_cost = proxy.select("warehouse_id", F.col("fuel_cost_per_delivered_each_inr").alias("_proxy"))
    joined = billed.join(proxy_cost, "warehouse_id", "left").withColumn("_billed", any_billed == 1)
    return joined.select(
        "warehouse_id", "warehouse_code",
        F.when(F.col("_billed"), "billed").otherwise("proxy").alias("cost_source"),
        F.when(F.col("_billed"), F.col("freight_cost_per_delivered_each_inr"))
        .otherwise(F.col("_proxy")).alias("cost_per_delivered_each_inr"),
    )


def warehouse_service_cost(warehouses: DataFrame, deliveries: DataFrame, billed: DataFrame,
                           proxy: DataFrame) -> DataFrame:
    """Per warehouse: lateness and excursions beside billed and proxy freight per each."""
    service = (deliveries.groupBy("warehouse_id")
               .agg(F.count(F.lit(1)).alias("delivery_rows"),
                    F.count_if(F.col("delay_minutes") > LATE_MINUTES).alias("_late"),
                    F.sum("temperature_excursion_flag").alias("_exc")))
    return (warehouses.select("warehouse_id", "warehouse_code")
            .join(service, "warehouse_id", "left")
            .join(billed.select("warehouse_id",
                                F.col("freight_cost_per_delivered_each_inr").alias("billed_per_each")),
                  "warehouse_id", "left")
            .join(proxy.select("warehouse_id",
                               F.col("fuel_cost_per_delivered_each_inr").alias("proxy_per_each")),
                  "warehouse_id", "left")
            .withColumn("delivery_rows", F.coalesce(F.col("delivery_rows"), F.lit(0)))
            .withColumn("late_share", ratio(F.col("_late"), F.col("delivery_rows")))
            .withColumn("excursions_per_100",
                        ratio(F.coalesce(F.col("_exc"), F.lit(0)) * 100, F.col("delivery_rows")))
            .select("warehouse_id", "warehouse_code", "delivery_rows", "late_share",
                    "excursions_per_100", "billed_per_each", "proxy_per_each"))


def network_summary(deliveries: DataFrame, billed: DataFrame) -> DataFrame:
    """One row: mean delivery delay and the range and spread of billed freight per each."""
    delay = deliveries.agg(F.avg("delay_minutes").alias("mean_delay_minutes"),
                           F.lit(None).cast("double").alias("min_freight_per_each"),
                           F.lit(None).cast("double").alias("max_freight_per_each"))
    freight = billed.agg(F.lit(None).cast("double").alias("mean_delay_minutes"),
                         F.min("freight_cost_per_delivered_each_inr").alias("min_freight_per_each"),
                         F.max("freight_cost_per_delivered_each_inr").alias("max_freight_per_each"))
    # Two one-row aggregates merged by a union and a global aggregate (no join).
    merged = delay.unionByName(freight).agg(
        F.max("mean_delay_minutes").alias("mean_delay_minutes"),
        F.max("min_freight_per_each").alias("min_freight_per_each"),
        F.max("max_freight_per_each").alias("max_freight_per_each"))
    return merged.withColumn(
        "freight_spread",
        F.when(F.col("min_freight_per_each") != 0,
               F.col("max_freight_per_each") / F.col("min_freight_per_each") - 1))

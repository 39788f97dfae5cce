"""Service and cost metrics: fill rate, OTIF, route lateness, cold chain,
freight proxy, returns and billed freight.

Scale notes. The fact tables (order lines, deliveries) are the big inputs;
outlets, products, regions and warehouses are dimensions. Every metric first
aggregates a fact to the grain of the next join key (lines to one row per
order, deliveries to one row per delivery id) so that the shuffle carries
partial sums instead of raw rows, and Catalyst's partial aggregation combines
map-side. Hot keys (one product on a tenth of the lines, outlets with many
orders) only ever meet a dimension or an aggregation, where partial
aggregation and adaptive skew-join splitting absorb them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart.functions.arith import money, ratio
from supplymart.operators.cleaning import clean_outlets, convert_to_eaches

# Lateness threshold (minutes) and the minimum deliveries for a route to be ranked.
LATE_MINUTES = 120
MIN_ROUTE_DELIVERIES = 10
# Grace (minutes) for on-time-in-full; the strict rate uses 0.
OTIF_GRACE_MINUTES = 60


def _eaches_per_order(lines: DataFrame, **also: Column) -> DataFrame:
    """One row per order: summed ordered and delivered eaches, its line count and ``also`` other aggregates.

    Sums ignore nulls and stay null when every value is null, so summing these
    per-order figures again equals summing the lines directly.
    """
    if "delivered_eaches" not in lines.columns:
        lines = convert_to_eaches(lines)
    return lines.groupBy("order_id").agg(
        F.sum("ordered_eaches").alias("ordered_eaches"),
        F.sum("delivered_eaches").alias("delivered_eaches"),
        F.count(F.lit(1)).alias("line_rows"),
        *[total.alias(name) for name, total in also.items()],
    )


def _active_outlets(outlets: DataFrame) -> DataFrame:
    if "is_test" in outlets.columns:
        return outlets
    return clean_outlets(outlets)


# ---------------------------------------------------------------- fill rate

def fill_rate_base(lines: DataFrame, orders: DataFrame, outlets: DataFrame,
                   period: tuple[str, str] | None = None, **also: Column) -> DataFrame:
    """Per-order eaches (and ``also`` other line aggregates) of kept orders joined to their
    active, non-test outlet.

    Orders whose status is exactly ``CANCELLED`` or null are left out, as are
    test and deleted outlets. ``period`` is a half-open ``[start, end)`` range
    on ``order_date``.
    """
    kept = orders.filter(F.col("order_status") != "CANCELLED")
    if period is not None:
        kept = kept.filter((F.col("order_date") >= F.lit(period[0]).cast("date"))
                           & (F.col("order_date") < F.lit(period[1]).cast("date")))
    outlet_dim = _active_outlets(outlets).filter(~F.col("is_test"))
    return (_eaches_per_order(lines, **also)
            .join(kept.select("order_id", "outlet_id", "order_date"), "order_id")
            .join(outlet_dim.select("outlet_id", "outlet_code", "outlet_name",
                                    F.col("city_clean").alias("city"), "region_id"),
                  "outlet_id"))


def fill_rate_totals(grouped) -> DataFrame:
    """Both totals (nulls ignored, all-null gives null) and their ratio."""
    return (grouped.agg(F.sum("ordered_eaches").alias("total_ordered_eaches"),
                        F.sum("delivered_eaches").alias("total_delivered_eaches"))
            .withColumn("fill_rate_eaches",
                        ratio(F.col("total_delivered_eaches"), F.col("total_ordered_eaches"))))


def fill_rate_by_outlet(lines: DataFrame, orders: DataFrame, outlets: DataFrame,
                        period: tuple[str, str] | None = None) -> DataFrame:
    """Delivered over ordered eaches per outlet (see ``fill_rate_base`` for exclusions).

    Both totals sum independently; the rate is null when nothing was ordered
    and is not capped at 1.
    """
    base = fill_rate_base(lines, orders, outlets, period)
    return fill_rate_totals(
        base.groupBy("outlet_id", "outlet_code", "outlet_name", "city", "region_id"))


# ---------------------------------------------------------------- OTIF

def _otif_per_delivery(deliveries: DataFrame, grace: int, *keep: str) -> DataFrame:
    """One row per delivery id with its row count, on-time counts and columns to ``keep``.

    Rows sharing a delivery id are copies, so the id determines all other columns.
    """
    delivered = F.col("delivery_status") == "DELIVERED"
    delay = F.col("delay_minutes")
    return deliveries.groupBy("delivery_id", "order_id", *keep).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delivered & (delay <= grace)).alias("otif_grace"),
        F.count_if(delivered & (delay <= 0)).alias("otif_strict"),
    )


def otif_base(deliveries: DataFrame, orders: DataFrame, outlets: DataFrame,
              grace: int = OTIF_GRACE_MINUTES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per-delivery on-time counts, with columns to ``keep``, joined to the order and its
    active, non-test outlet."""
    outlet_dim = (_active_outlets(outlets).filter(~F.col("is_test"))
                  .select("outlet_id", "outlet_code", "region_id"))
    return (_otif_per_delivery(deliveries, grace, *keep)
            .join(orders.select("order_id", "outlet_id", "order_date"), "order_id")
            .join(outlet_dim, "outlet_id"))


def otif_by_region(deliveries: DataFrame, orders: DataFrame, outlets: DataFrame,
                   regions: DataFrame, grace: int = OTIF_GRACE_MINUTES) -> DataFrame:
    """On-time-in-full per outlet region.

    The denominator counts distinct delivery ids; the numerators count
    delivery rows with status exactly ``DELIVERED`` and a delay within the grace
    (or within 0 for the strict rate). Test and deleted outlets are left out;
    there is no order-status filter.
    """
    joined = (otif_base(deliveries, orders, outlets, grace)
              .join(regions.select("region_id", "region_name"), "region_id"))
    return otif_rates(joined.groupBy("region_id", "region_name"))


def otif_rates(grouped) -> DataFrame:
    """Distinct deliveries and both on-time rates of per-delivery rows."""
    return (grouped.agg(F.count(F.lit(1)).alias("total_deliveries"),
                        F.sum("otif_grace").alias("otif_count_60min_grace"),
                        F.sum("otif_strict").alias("_strict"))
            .withColumn("otif_rate_60min_grace",
                        ratio(F.col("otif_count_60min_grace"), F.col("total_deliveries")))
            .withColumn("otif_rate_strict", ratio(F.col("_strict"), F.col("total_deliveries")))
            .drop("_strict"))


# ---------------------------------------------------------------- routes

def route_lateness(deliveries: DataFrame, late: int = LATE_MINUTES,
                   min_deliveries: int = MIN_ROUTE_DELIVERIES) -> DataFrame:
    """Per route with at least ``min_deliveries`` rows: count and share over ``late`` minutes."""
    return (deliveries.groupBy("route_id")
            .agg(F.count(F.lit(1)).alias("total_deliveries"),
                 F.count_if(F.col("delay_minutes") > late).alias("late_over_2hr_count"))
            .filter(F.col("total_deliveries") >= min_deliveries)
            .withColumn("pct_late_over_2hr",
                        ratio(F.col("late_over_2hr_count"), F.col("total_deliveries"))))


# ---------------------------------------------------------------- cold chain

def chilled_orders(lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order with a catalogued line: ``has_chilled_item`` 1 if any line is chilled."""
    return (lines.select("order_id", "product_id")
            .join(products.select("product_id", "is_chilled"), "product_id")
            .groupBy("order_id")
            .agg(F.max(F.when(F.col("is_chilled") == 1, 1).otherwise(0)).cast("int")
                 .alias("has_chilled_item")))


def cold_chain_excursions(deliveries: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Excursions per 100 delivery rows, for orders with and without a chilled item."""
    return (deliveries.select("order_id", "temperature_excursion_flag")
            .join(chilled_orders(lines, products), "order_id")
            .groupBy("has_chilled_item")
            .agg(F.count(F.lit(1)).alias("total_deliveries"),
                 F.sum("temperature_excursion_flag").cast("bigint").alias("excursion_count"))
            .withColumn("excursions_per_100",
                        ratio(F.col("excursion_count") * 100, F.col("total_deliveries"))))


# ---------------------------------------------------------------- freight proxy

def freight_proxy_by_warehouse(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Driver-entered fuel cost per delivered each, per warehouse.

    Deliveries inner-join their order's lines. ``total_fuel_cost_inr`` counts
    each delivery's fuel once; ``total_fuel_cost_per_line_inr`` counts it once
    per joined line row (the figure of a plain join). Delivered eaches sum over
    the joined rows, so split or repeated deliveries count an order's eaches
    again.
    """
    per_order = _eaches_per_order(lines)
    per_delivery = (deliveries.groupBy("delivery_id", "order_id", "warehouse_id")
                    .agg(F.first("fuel_cost_inr", ignorenulls=True).alias("fuel"),
                         F.count(F.lit(1)).alias("rows")))
    joined = per_delivery.join(per_order, "order_id")
    line_rows = (F.col("rows") * F.col("line_rows")).cast("decimal(20,0)")
    return (joined.groupBy("warehouse_id")
            .agg(F.count(F.lit(1)).alias("total_deliveries"),
                 money(F.sum("fuel")).alias("total_fuel_cost_inr"),
                 money(F.sum(F.col("fuel") * line_rows)).alias("total_fuel_cost_per_line_inr"),
                 F.sum(F.col("rows") * F.col("delivered_eaches")).alias("total_delivered_eaches"))
            .withColumn("fuel_cost_per_delivered_each_inr",
                        ratio(F.col("total_fuel_cost_inr"), F.col("total_delivered_eaches"))))


# ---------------------------------------------------------------- returns

def returns_by_category(returns: DataFrame, products: DataFrame) -> DataFrame:
    """Return rows, absolute quantity and signed credit value per ABC class and reason."""
    return (returns.select("product_id", "return_qty", "return_reason_code", "credit_note_value_inr")
            .join(products.select("product_id", "abc_class"), "product_id")
            .groupBy("abc_class", "return_reason_code")
            .agg(F.count(F.lit(1)).alias("return_count"),
                 F.sum(F.abs("return_qty")).alias("total_return_qty"),
                 money(F.sum("credit_note_value_inr")).alias("total_credit_note_value_inr")))


# ---------------------------------------------------------------- billed freight

def delivered_eaches_by_warehouse(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Delivered eaches per warehouse id over delivery rows joined to their lines."""
    per_order = _eaches_per_order(lines).select("order_id", "delivered_eaches")
    per_delivery_order = (deliveries.groupBy("warehouse_id", "order_id")
                          .agg(F.count(F.lit(1)).alias("rows")))
    return (per_delivery_order.join(per_order, "order_id")
            .groupBy("warehouse_id")
            .agg(F.sum(F.col("rows") * F.col("delivered_eaches")).alias("total_delivered_eaches")))


def freight_cost_by_warehouse(warehouses: DataFrame, invoices: DataFrame, deliveries: DataFrame,
                              lines: DataFrame) -> DataFrame:
    """Billed freight, detention and invoice count per warehouse, with freight per delivered each.

    Invoices match a warehouse by exact code (unknown codes drop out; every
    status counts). Eaches come from delivery rows of the warehouse id joined
    to their order lines. Detention is not part of the ratio.
    """
    billed = (invoices.groupBy("warehouse_code")
              .agg(money(F.sum("amount_inr")).alias("total_freight_cost_inr"),
                   money(F.sum("detention_charge_inr")).alias("total_detention_inr"),
                   F.count(F.lit(1)).alias("invoice_count")))
    eaches = delivered_eaches_by_warehouse(deliveries, lines)
    return (warehouses.select("warehouse_id", "warehouse_code", "warehouse_name")
            .join(billed, "warehouse_code", "left")
            .join(eaches, "warehouse_id", "left")
            .withColumn("freight_cost_per_delivered_each_inr",
                        ratio(F.col("total_freight_cost_inr"), F.col("total_delivered_eaches")))
            .select("warehouse_id", "warehouse_code", "warehouse_name", "total_freight_cost_inr",
                    "total_detention_inr", "invoice_count", "total_delivered_eaches",
                    "freight_cost_per_delivered_each_inr"))

"""Service commitments: fill rate in cases, and all service figures by fiscal quarter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart.functions.arith import ratio
from supplymart.operators.metrics import fill_rate_base, fill_rate_totals, otif_base, otif_rates

# Months by which the fiscal year starts after the calendar year.
FISCAL_OFFSET_MONTHS = 3


def in_cases(quantity: str) -> Column:
    """A line's quantity in cases, fractions kept; null for other units and for eaches without a pack size."""
    return (F.when(F.col("qty_uom") == "CASE", F.col(quantity).cast("double"))
            .when(F.col("qty_uom") == "EACH", ratio(F.col(quantity), F.col("case_pack_at_order"))))


def fill_rate_by_outlet_cases(lines: DataFrame, orders: DataFrame, outlets: DataFrame,
                              period: tuple[str, str] | None = None) -> DataFrame:
    """Delivered over ordered cases per outlet, beside the rate in eaches.

    Counts the orders and outlets of ``fill_rate_by_outlet``. ``lines_without_cases``
    tells how many lines have no ordered quantity in cases.
    """
    ordered = in_cases("ordered_qty")
    base = fill_rate_base(lines, orders, outlets, period, ordered_cases=F.sum(ordered),
                          delivered_cases=F.sum(in_cases("delivered_qty")), without_cases=F.count_if(ordered.isNull()))
    cases_ordered, cases_delivered = F.sum("ordered_cases"), F.sum("delivered_cases")
    return base.groupBy("outlet_id", "outlet_code", "outlet_name").agg(
        cases_ordered.alias("total_ordered_cases"), cases_delivered.alias("total_delivered_cases"),
        ratio(cases_delivered, cases_ordered).alias("fill_rate_cases"),
        F.sum("without_cases").alias("lines_without_cases"),
        ratio(F.sum("delivered_eaches"), F.sum("ordered_eaches")).alias("fill_rate_eaches"))


def fiscal_quarter(date: Column) -> Column:
    """``Q1 FY27`` for April to June 2026: fiscal years start in April and are named by their end."""
    shifted = F.add_months(date, -FISCAL_OFFSET_MONTHS)
    return F.concat(F.lit("Q"), F.quarter(shifted), F.lit(" FY"), F.date_format(F.add_months(shifted, 12), "yy"))


def _members(**levels: Column | str) -> Column:
    """One row for each level on which a row counts: ``level`` and ``member_id``."""
    return F.inline(F.array(*[
        F.struct(F.lit(level).alias("level"), (F.col(member) if isinstance(member, str) else member).alias("member_id"))
        for level, member in levels.items()]))


def service_by_quarter(lines: DataFrame, orders: DataFrame, outlets: DataFrame, deliveries: DataFrame,
                       regions: DataFrame) -> DataFrame:
    """Fill rate and on-time-in-full per fiscal quarter of the order date, for the network
    (member 0) and every region, warehouse, route and outlet.

    An order's lines count once at each different warehouse and route that delivered
    it. A delivery counts under its own. Rows are spread over levels only after they
    were summed per order or delivery, and are summed again before the shuffle.
    """
    keys = ["fiscal_quarter", "level", "member_id"]
    quarter = fiscal_quarter(F.col("order_date")).alias("fiscal_quarter")
    network = F.lit(0).cast("long")

    filled = fill_rate_base(lines, orders, outlets)
    eaches = [quarter, "ordered_eaches", "delivered_eaches"]
    stops = (deliveries.select("order_id", _members(WAREHOUSE="warehouse_id", ROUTE="route_id"))
             .filter("member_id is not null").distinct())
    filled = (filled.select(*eaches, _members(NETWORK=network, REGION="region_id", OUTLET="outlet_id"))
              .unionByName(filled.join(stops, "order_id").select(*eaches, "level", "member_id")))

    on_time = (otif_base(deliveries, orders, outlets, keep=("warehouse_id", "route_id"))
               .join(regions.select("region_id"), "region_id", "left_semi")
               .select(quarter, "otif_grace", "otif_strict", _members(
                   NETWORK=network, REGION="region_id", WAREHOUSE="warehouse_id", ROUTE="route_id", OUTLET="outlet_id")))
    members = lambda df: df.filter("member_id is not null").groupBy(*keys)
    return fill_rate_totals(members(filled)).join(otif_rates(members(on_time)), keys, "full").select(
        *keys, "total_ordered_eaches", "total_delivered_eaches", "fill_rate_eaches", "total_deliveries",
        "otif_rate_60min_grace", "otif_rate_strict")

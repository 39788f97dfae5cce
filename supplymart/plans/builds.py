"""Mart builds: core, freight, competitor listings and price gap, and the full rebuild.

Each build reads the raw tables of a source folder, writes its marts, publishes
them together, publishes its views and logs its data checks, then returns a
DataFrame: the table counts for the core and full builds, the main table for
the others. Later steps read the marts just written, which cuts the lineage
and means a step never recomputes an earlier one.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.operators import cleaning, freight, matching, metrics, pricing, quality, temporal
from supplymart.plans import listings as listing_jobs
from supplymart.plans.freight import DATE_FROM, DATE_TO, check_freight_coverage_rows
from supplymart.sources import api_pages
from supplymart.sources.marts import (MartBuild, counts_frame, mart_root, read_mart, register_views,
                                      report_checks)
from supplymart.sources.tables import Tables

log = logging.getLogger("supplymart")

# Marts written in one folder per month, range-partitioned by month and key.
PARTITIONING = {"fact_orders_clean": (["order_month"], ["order_month", "order_id"])}

CORE_MARTS = ["dim_outlets", "fact_orders_clean", "fact_order_lines_clean", "fact_deliveries_clean",
              "fact_returns_clean", "fact_order_lines_priced", "regions", "warehouses", "products",
              "order_lines"]


def _core(spark: SparkSession, base_dir: str) -> list[tuple[str, int]]:
    with MartBuild(spark, mart_root(spark, base_dir)) as build:
        counts = _write_core(Tables(spark, base_dir), build)
    _publish_core_views(build)
    return counts


def _write_core(t: Tables, build: MartBuild) -> list[tuple[str, int]]:
    # Plans are built inside the worker threads, so their analysis overlaps too.
    marts = {
        "dim_outlets": lambda: cleaning.clean_outlets(t.outlets),
        "fact_orders_clean": lambda: cleaning.parse_order_times(t.order_headers)
        .withColumn("order_month", F.trunc("order_date", "month")),
        "fact_order_lines_clean": lambda: cleaning.convert_to_eaches(t.order_lines),
        "fact_deliveries_clean": lambda: cleaning.parse_delivery_times(t.deliveries),
        "fact_returns_clean": lambda: cleaning.normalize_returns(t.returns_credit_notes),
        "fact_order_lines_priced": lambda: temporal.price_as_of_order(t.order_lines, t.order_headers,
                                                                      t.product_price_history),
        "regions": lambda: t.regions,
        "warehouses": lambda: t.warehouses,
        "products": lambda: t.products,
        "order_lines": lambda: t.order_lines,
    }
    # The marts are independent, so their writes run as concurrent Spark jobs
    # (small dimension copies no longer wait behind the large facts). Each check
    # reads the marts it needs as soon as they are written (times already
    # parsed, price windows already joined), while the other writes go on.
    mart = build.read
    checks = {
        ("dim_outlets",): lambda: quality.check_outlets(mart("dim_outlets")),
        ("order_lines",): lambda: quality.check_unit_coverage(mart("order_lines")),
        ("fact_orders_clean", "fact_deliveries_clean"): lambda: quality.check_time_parsing(
            mart("fact_orders_clean"), mart("fact_deliveries_clean")),
        ("fact_returns_clean",): lambda: quality.check_return_signs(mart("fact_returns_clean")),
        ("order_lines", "fact_orders_clean"): lambda: quality.check_price_windows(
            quality.price_window_counts(mart("order_lines"), mart("fact_orders_clean"), t.product_price_history)),
    }

    def write(name: str) -> int:
        partition_by, range_keys = PARTITIONING.get(name, (None, None))
        return build.write(name, marts[name](), partition_by, range_keys)

    with ThreadPoolExecutor(max_workers=len(marts) + len(checks)) as pool:
        writes = {name: pool.submit(write, name) for name in marts}

        def run_check(needs, build):
            for name in needs:
                writes[name].result()
            return report_checks(build(), "core")

        reports = [pool.submit(run_check, needs, build) for needs, build in checks.items()]
        counts = [(name, writes[name].result()) for name in marts]
        for r in reports:
            r.result()
    return counts


def _publish_core_views(build: MartBuild) -> None:
    # The metric views read the marts (each read once); their plans are analysed in parallel.
    with ThreadPoolExecutor(max_workers=len(CORE_MARTS)) as pool:
        m = dict(zip(CORE_MARTS, pool.map(build.read, CORE_MARTS)))
    views = {
        "fill_rate_by_outlet": lambda: metrics.fill_rate_by_outlet(
            m["fact_order_lines_clean"], m["fact_orders_clean"], m["dim_outlets"]),
        "otif_by_region": lambda: metrics.otif_by_region(
            m["fact_deliveries_clean"], m["fact_orders_clean"], m["dim_outlets"], m["regions"]),
        "route_lateness": lambda: metrics.route_lateness(m["fact_deliveries_clean"]),
        "cold_chain_excursions": lambda: metrics.cold_chain_excursions(
            m["fact_deliveries_clean"], m["fact_order_lines_clean"], m["products"]),
        "freight_cost_proxy_by_warehouse": lambda: metrics.freight_proxy_by_warehouse(
            m["fact_deliveries_clean"], m["fact_order_lines_clean"]),
        "returns_by_category": lambda: metrics.returns_by_category(m["fact_returns_clean"], m["products"]),
    }

    def publish(name: str) -> None:
        register_views({name: views[name]()})

    with ThreadPoolExecutor(max_workers=len(views)) as pool:
        for future in [pool.submit(publish, name) for name in views]:
            future.result()


def build_core_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the operational tables into marts, publish the metric views, report checks."""
    return counts_frame(spark, _core(spark, base_dir))


def _freight(spark: SparkSession, base_dir: str) -> list[tuple[str, int]]:
    t = Tables(spark, base_dir)
    invoices = freight.freight_invoices(t.api_pages, DATE_FROM, DATE_TO).select(
        *freight.FREIGHT_INVOICE_COLUMNS)
    with MartBuild(spark, mart_root(spark, base_dir)) as build:
        counts = [("fact_freight_invoices", build.write("fact_freight_invoices", invoices)),
                  ("dim_carriers", build.write("dim_carriers", api_pages.read_carriers(t.api_pages)))]
    billed = metrics.freight_cost_by_warehouse(t.warehouses, build.read("fact_freight_invoices"),
                                               t.deliveries, t.order_lines)
    register_views({"freight_cost_real_by_warehouse": billed})
    report_checks(check_freight_coverage_rows(billed), "freight")
    return counts


def build_freight_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the freight invoice table and carrier dimension; return the invoice table."""
    _freight(spark, base_dir)
    return read_mart(spark, mart_root(spark, base_dir), "fact_freight_invoices")


def _listings(spark: SparkSession, base_dir: str) -> list[tuple[str, int]]:
    t = Tables(spark, base_dir)
    with MartBuild(spark, mart_root(spark, base_dir)) as build:
        count = build.write("raw_competitor_listings", listing_jobs.competitor_listings(t.site_pages))
    report_checks(listing_jobs.listing_field_checks(build.read("raw_competitor_listings")), "listings")
    return [("raw_competitor_listings", count)]


def build_competitor_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract listings from the crawlable stored pages and write the raw listing table."""
    _listings(spark, base_dir)
    return read_mart(spark, mart_root(spark, base_dir), "raw_competitor_listings")


def _price_gap(spark: SparkSession, base_dir: str, listings: DataFrame | None = None) -> list[tuple[str, int]]:
    t = Tables(spark, base_dir)
    if listings is None:
        listings = listing_jobs.materialized_listings(t)
    with MartBuild(spark, mart_root(spark, base_dir)) as build:

        def write(name: str, rows: DataFrame) -> DataFrame:
            counts.append((name, build.write(name, rows)))
            return build.read(name)

        counts: list[tuple[str, int]] = []
        matches = write(listing_jobs.MATCHES, matching.match_listings(listings, t.products))
        gaps = write("competitor_price_gap", pricing.price_gap(matches, t.products))
        position = write("top20_skus_price_position_mumbai", pricing.price_position(
            pricing.top_skus_by_value(t.order_lines), t.products, pricing.lowest_observed_price(gaps)))
    report_checks(listing_jobs.match_quality_checks(matches, gaps, position), "price_gap")
    return counts


def build_price_gap_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match listings, validate against MRP and write gaps, all outcomes and the top-SKU position."""
    _price_gap(spark, base_dir)
    return read_mart(spark, mart_root(spark, base_dir), "competitor_price_gap")


class BuildFailed(RuntimeError):
    """A build step failed; later steps were not started."""


def rebuild_all_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the core, freight, listing and price-gap builds in order, stopping at the first failure.

    Each build publishes its tables together, so a rerun, or a rerun after a stop,
    rebuilds everything with no manual cleanup.
    """
    root = mart_root(spark, base_dir)
    steps = [
        ("build_core_marts", lambda: _core(spark, base_dir)),
        ("build_freight_mart", lambda: _freight(spark, base_dir)),
        ("build_competitor_listings", lambda: _listings(spark, base_dir)),
        ("build_price_gap_mart",
         lambda: _price_gap(spark, base_dir, read_mart(spark, root, "raw_competitor_listings"))),
    ]
    counts: list[tuple[str, int]] = []
    for name, step in steps:
        try:
            counts.extend(step())
        except Exception as exc:
            log.error("rebuild stopped: %s failed: %s", name, exc)
            raise BuildFailed(f"{name} failed; later builds were not started") from exc
    return counts_frame(spark, counts)

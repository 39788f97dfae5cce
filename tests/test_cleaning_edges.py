"""Edge cases of cleaning, parsing, the price-window join and the metrics, on hand-built rows."""

import datetime as dt
from decimal import Decimal

from supplymart.operators import cleaning, metrics, temporal
from supplymart.sources.tables import conform

OUTLET_DDL = ("outlet_id BIGINT, outlet_code STRING, outlet_name STRING, city STRING, region_id BIGINT, "
              "is_deleted INT, gst_number STRING, phone STRING, latitude DOUBLE, longitude DOUBLE")


def outlets(spark, rows):
    return spark.createDataFrame(rows, OUTLET_DDL)


def test_clean_outlets_city_aliases_and_test_flag(spark):
    rows = [(1, "TST1", "A", " Bangalore ", 1, 0, None, None, None, None),
            (2, "tst1", "B", "bangalore", 1, 0, None, None, None, None),
            (3, "OUT3", "C", " New Delhi ", 1, 0, None, None, None, None),
            (4, "OUT4", "D", "New  Delhi", 1, 0, None, None, None, None),
            (5, "OUT5", "E", None, 1, 0, None, None, None, None),
            (6, "OUT6", "F", "Pune", 1, None, None, None, None, None),
            (7, "OUT7", "G", "Pune", 1, 1, None, None, None, None)]
    out = {r.outlet_id: r for r in cleaning.clean_outlets(outlets(spark, rows)).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5]
    assert out[1].city_clean == "Bengaluru" and out[1].is_test is True
    assert out[2].city_clean == "bangalore" and out[2].is_test is False
    assert out[3].city_clean == "Delhi"
    assert out[4].city_clean == "New  Delhi"
    assert out[5].city_clean is None


def test_convert_to_eaches(spark):
    lines = spark.createDataFrame(
        [(1, 1, 1, "CASE", 3, 3, 2, 12, Decimal("1.00")),
         (2, 1, 1, "EACH", 5, 5, 5, None, Decimal("1.00")),
         (3, 1, 1, "PALLET", 2, 2, 2, 12, Decimal("1.00")),
         (4, 1, 1, "case", 2, 2, 2, 12, Decimal("1.00")),
         (5, 1, 1, "CASE", 2, 2, None, None, Decimal("1.00")),
         (6, 1, 1, None, 2, 2, 2, 6, None)],
        "order_line_id BIGINT, order_id BIGINT, product_id BIGINT, qty_uom STRING, ordered_qty BIGINT, "
        "allocated_qty BIGINT, delivered_qty BIGINT, case_pack_at_order INT, line_value_inr DECIMAL(18,2)")
    out = {r.order_line_id: r for r in cleaning.convert_to_eaches(lines).collect()}
    assert (out[1].ordered_eaches, out[1].delivered_eaches) == (36, 24)
    assert out[2].ordered_eaches == 5
    assert out[3].ordered_eaches is None and out[4].ordered_eaches is None
    assert out[5].ordered_eaches is None and out[5].delivered_eaches is None
    assert out[6].ordered_eaches is None


def test_parse_order_times(spark):
    rows = [(1, "ERP_WEB", "05/03/2026 14:07"), (2, "ERP_WEB", "31/02/2026 14:07"),
            (3, "ERP_WEB", "5/3/2026 4:07"), (4, "ERP_WEB", " 05/03/2026 14:07"),
            (5, "PARTNER_API", "2025-12-25T20:45:00Z"), (6, "SFA_MOBILE", "2026-03-05 14:07:00"),
            (7, None, "2026-03-05T14:07:00+05:30"), (8, "EDI_LEGACY", "2026-03-05 14:07:00"),
            (9, "SFA_MOBILE", "N/A"), (10, "ERP_WEB", ""), (11, "ERP_WEB", None),
            (12, "EDI_LEGACY", "yesterday 9pm"), (13, "SFA_MOBILE", "05/03/2026 14:07")]
    orders = spark.createDataFrame(rows, "order_id BIGINT, source_system STRING, created_at STRING") \
        .selectExpr("*", "DATE'2026-03-05' AS order_date")
    out = {r.order_id: r.created_at_parsed for r in cleaning.parse_order_times(orders).collect()}
    assert out[1] == dt.datetime(2026, 3, 5, 14, 7)
    assert out[2] is None and out[4] is None and out[9] is None and out[10] is None
    assert out[11] is None and out[12] is None and out[13] is None
    assert out[3] == dt.datetime(2026, 3, 5, 4, 7)
    # Partner orders keep the UTC clock time; the zone is dropped, not converted.
    assert out[5] == dt.datetime(2025, 12, 25, 20, 45)
    assert out[6] == dt.datetime(2026, 3, 5, 14, 7)
    assert out[7] == dt.datetime(2026, 3, 5, 14, 7)
    assert out[8] == dt.datetime(2026, 3, 5, 14, 7)


def test_parse_delivery_times(spark):
    rows = [(1, "TELEMATICS_B", "05-Mar-2026 12:07 AM"), (2, "TELEMATICS_B", "05-Mar-2026 12:07 PM"),
            (3, "TELEMATICS_B", "05-Mar-2026 01:07 PM"), (4, "TELEMATICS_A", None),
            (5, "TELEMATICS_C", "2026-03-05T14:07:00+05:30"), (6, "TELEMATICS_B", "31-Feb-2026 01:07 PM"),
            (7, "TELEMATICS_A", "2026-03-05 14:07:00"), (8, None, "2026-03-05 14:07:00"),
            (9, "TELEMATICS_B", "05-Xyz-2026 01:07 PM"), (10, "TELEMATICS_B", "05-Mar-2026 13:07 PM")]
    deliveries = spark.createDataFrame(rows, "delivery_id BIGINT, telematics_vendor STRING, actual_arrival STRING") \
        .selectExpr("*", "'2026-03-05 10:00:00' AS planned_arrival")
    out = {r.delivery_id: r for r in cleaning.parse_delivery_times(deliveries).collect()}
    assert out[1].actual_arrival_parsed == dt.datetime(2026, 3, 5, 0, 7)
    assert out[2].actual_arrival_parsed == dt.datetime(2026, 3, 5, 12, 7)
    assert out[3].actual_arrival_parsed == dt.datetime(2026, 3, 5, 13, 7)
    assert out[4].actual_arrival_parsed is None
    assert out[5].actual_arrival_parsed == dt.datetime(2026, 3, 5, 14, 7)
    assert out[6].actual_arrival_parsed is None
    assert out[7].actual_arrival_parsed == dt.datetime(2026, 3, 5, 14, 7)
    assert out[8].actual_arrival_parsed == dt.datetime(2026, 3, 5, 14, 7)
    assert out[9].actual_arrival_parsed is None and out[10].actual_arrival_parsed is None
    assert out[1].planned_arrival_parsed == dt.datetime(2026, 3, 5, 10, 0)


def test_invoice_created_at_shifted_to_india_time(spark):
    inv = spark.createDataFrame([(1, 2, "2025-12-25T20:45:00Z"), (None, None, "junk")],
                                "amount BIGINT, detention_charge BIGINT, created_at_utc STRING")
    out = cleaning.normalize_invoices(inv).collect()
    assert out[0].created_at_ist == dt.datetime(2025, 12, 26, 2, 15)
    assert out[0].amount_inr == Decimal("0.01") and out[0].detention_charge_inr == Decimal("0.02")
    assert out[1].created_at_ist is None and out[1].amount_inr is None


def test_price_window_boundaries_gaps_and_overlaps(spark):
    lines = spark.createDataFrame([(1, 10, 100), (2, 11, 100), (3, 12, 100), (3, 12, 100)],
                                  "order_line_id BIGINT, order_id BIGINT, product_id BIGINT")
    orders = spark.createDataFrame(
        [(10, dt.date(2025, 3, 31)), (11, dt.date(2025, 6, 1)), (12, dt.date(2025, 4, 10))],
        "order_id BIGINT, order_date DATE")
    history = spark.createDataFrame(
        [(1, 100, Decimal("10"), Decimal("9"), dt.date(2024, 7, 1), dt.date(2025, 3, 31)),
         (2, 100, Decimal("11"), Decimal("10"), dt.date(2025, 4, 1), dt.date(2025, 4, 30)),
         (3, 100, Decimal("12"), Decimal("11"), dt.date(2025, 4, 5), dt.date(2025, 5, 15))],
        "price_history_id BIGINT, product_id BIGINT, mrp_inr DECIMAL(18,2), list_price_inr DECIMAL(18,2), "
        "effective_from DATE, effective_to DATE")
    out = temporal.price_as_of_order(lines, orders, history).collect()
    by_line = {}
    for r in out:
        by_line.setdefault(r.order_line_id, []).append(r.price_history_id)
    assert by_line[1] == [1]
    assert by_line[2] == [None]
    assert sorted(by_line[3]) == [2, 2, 3, 3]


def _fill_inputs(spark):
    outlet_rows = [(1, "OUT1", "A", "Pune", 1, 0, None, None, None, None),
                   (2, "TST2", "B", "Pune", 1, 0, None, None, None, None)]
    orders = spark.createDataFrame(
        [(10, 1, dt.date(2026, 5, 3), "DELIVERED"), (11, 1, dt.date(2026, 5, 4), "CANCELLED"),
         (12, 1, dt.date(2026, 5, 4), "cancelled"), (13, 1, dt.date(2026, 5, 5), None),
         (14, 2, dt.date(2026, 5, 5), "DELIVERED")],
        "order_id BIGINT, outlet_id BIGINT, order_date DATE, order_status STRING")
    lines = spark.createDataFrame(
        [(1, 10, 1, "EACH", 10, 10, 8, None, None), (2, 10, 1, "EACH", 10, 10, None, None, None),
         (3, 11, 1, "EACH", 10, 10, 10, None, None), (4, 12, 1, "EACH", 10, 10, 0, None, None),
         (5, 13, 1, "EACH", 10, 10, 10, None, None), (6, 14, 1, "EACH", 10, 10, 10, None, None)],
        "order_line_id BIGINT, order_id BIGINT, product_id BIGINT, qty_uom STRING, ordered_qty BIGINT, "
        "allocated_qty BIGINT, delivered_qty BIGINT, case_pack_at_order INT, line_value_inr DECIMAL(18,2)")
    return lines, orders, outlets(spark, outlet_rows)


def test_fill_rate_excludes_cancelled_null_status_and_test_outlets(spark):
    lines, orders, outs = _fill_inputs(spark)
    rows = metrics.fill_rate_by_outlet(lines, orders, outs).collect()
    assert len(rows) == 1
    r = rows[0]
    # Lines (10, 8), (10, null) and the lower-case cancelled order's (10, 0) remain.
    assert (r.total_ordered_eaches, r.total_delivered_eaches) == (30, 8)
    assert abs(r.fill_rate_eaches - 8 / 30) < 1e-12


def test_otif_counts_rows_over_distinct_deliveries(spark):
    _, orders, outs = _fill_inputs(spark)
    regions = spark.createDataFrame([(1, "West")], "region_id BIGINT, region_name STRING")
    deliveries = spark.createDataFrame(
        [(1, 10, "DELIVERED", 0), (2, 10, "DELIVERED", 60), (3, 10, "DELIVERED", 61),
         (4, 10, "DELIVERED", None), (5, 10, "PARTIAL", 0), (5, 10, "PARTIAL", 0)],
        "delivery_id BIGINT, order_id BIGINT, delivery_status STRING, delay_minutes INT")
    r = metrics.otif_by_region(deliveries, orders, outs, regions).collect()[0]
    assert r.total_deliveries == 5 and r.otif_count_60min_grace == 2
    assert abs(r.otif_rate_60min_grace - 0.4) < 1e-12 and abs(r.otif_rate_strict - 0.2) < 1e-12


def test_route_lateness_threshold_and_minimum(spark):
    rows = [(1, 120)] * 9 + [(2, 120)] * 9 + [(2, 121)]
    deliveries = spark.createDataFrame(rows, "route_id BIGINT, delay_minutes INT")
    out = metrics.route_lateness(deliveries).collect()
    assert len(out) == 1 and out[0].route_id == 2
    assert out[0].late_over_2hr_count == 1 and abs(out[0].pct_late_over_2hr - 0.1) < 1e-12


def test_freight_proxy_counts_fuel_once_and_per_line(spark):
    deliveries = spark.createDataFrame([(1, 10, 3, Decimal("100.00"))],
                                       "delivery_id BIGINT, order_id BIGINT, warehouse_id BIGINT, "
                                       "fuel_cost_inr DECIMAL(18,2)")
    lines = spark.createDataFrame(
        [(10, "EACH", 1, 1, 1, None), (10, "EACH", 2, 2, 2, None), (10, "EACH", 3, 3, 3, None)],
        "order_id BIGINT, qty_uom STRING, ordered_qty BIGINT, allocated_qty BIGINT, delivered_qty BIGINT, "
        "case_pack_at_order INT")
    r = metrics.freight_proxy_by_warehouse(deliveries, lines).collect()[0]
    assert r.total_fuel_cost_inr == Decimal("100.00")
    assert r.total_fuel_cost_per_line_inr == Decimal("300.00")
    assert r.total_delivered_eaches == 6 and r.total_deliveries == 1


def test_returns_by_category_abs_quantity_signed_value(spark):
    returns = spark.createDataFrame([(1, -2, "DMG", Decimal("-10")), (1, 3, "DMG", Decimal("30"))],
                                    "product_id BIGINT, return_qty BIGINT, return_reason_code STRING, "
                                    "credit_note_value_inr DECIMAL(18,2)")
    products = spark.createDataFrame([(1, "A")], "product_id BIGINT, abc_class STRING")
    r = metrics.returns_by_category(returns, products).collect()[0]
    assert (r.return_count, r.total_return_qty, r.total_credit_note_value_inr) == (2, 5, Decimal("20.00"))


def test_conform_casts_required_and_keeps_extra_columns(spark):
    df = spark.createDataFrame([(1, "x", "extra")], "region_id INT, region_code STRING, note STRING") \
        .selectExpr("region_id", "region_code", "'West' AS region_name", "note")
    out = conform(df, "regions")
    assert dict(out.dtypes)["region_id"] == "bigint" and "note" in out.columns

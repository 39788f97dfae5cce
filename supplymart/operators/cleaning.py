"""Cleaning: the outlet dimension, eaches, parsed times, returns and invoices.

All are narrow transformations (no shuffle): projections, filters and
per-row expressions that Spark fuses into whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplymart.functions import timeparse as tp
from supplymart.functions.text import unicode_trim

# Whole-value city aliases applied after trimming (case-sensitive).
CITY_ALIASES = {"Bangalore": "Bengaluru", "New Delhi": "Delhi"}

# Code prefix that marks an internal test outlet (case-sensitive).
TEST_OUTLET_PREFIX = "TST"

OUTLET_COLUMNS = ["outlet_id", "outlet_code", "outlet_name", "city", "city_clean", "region_id",
                  "is_test", "gst_number", "phone", "latitude", "longitude"]


def clean_outlets(outlets: DataFrame, aliases: dict[str, str] | None = None,
                  test_prefix: str = TEST_OUTLET_PREFIX) -> DataFrame:
    """Active outlets with a cleaned city and a test flag.

    Rows whose ``is_deleted`` is not 0 (including null) are dropped.
    ``city_clean`` is the city with surrounding Unicode white space removed and
    whole-value aliases applied; ``is_test`` marks codes starting with the test
    prefix. Other columns pass through.
    """
    aliases = CITY_ALIASES if aliases is None else aliases
    trimmed = unicode_trim(F.col("city"))
    city_clean = trimmed
    for raw, clean in aliases.items():
        city_clean = F.when(trimmed == raw, F.lit(clean)).otherwise(city_clean)
    cleaned = (outlets.filter(F.col("is_deleted") == 0)
               .withColumn("city_clean", city_clean)
               .withColumn("is_test", F.coalesce(F.col("outlet_code").startswith(test_prefix),
                                                 F.lit(False))))
    rest = [c for c in cleaned.columns if c not in OUTLET_COLUMNS and c != "is_deleted"]
    return cleaned.select(*OUTLET_COLUMNS, *rest)


def convert_to_eaches(lines: DataFrame) -> DataFrame:
    """Add ``ordered_eaches``, ``allocated_eaches`` and ``delivered_eaches``.

    ``EACH`` quantities are kept, ``CASE`` quantities are multiplied by the case
    pack at order; any other unit (or a missing pack on a case line) gives null.
    """
    uom = F.col("qty_uom")
    pack = F.col("case_pack_at_order").cast("bigint")

    def eaches(qty: str):
        return (F.when(uom == "EACH", F.col(qty))
                .when(uom == "CASE", F.col(qty) * pack))

    return lines.withColumns({
        "ordered_eaches": eaches("ordered_qty"),
        "allocated_eaches": eaches("allocated_qty"),
        "delivered_eaches": eaches("delivered_qty"),
    })


def order_created_at(source: str = "source_system", text: str = "created_at"):
    """The creation time parsed with the text format of the order's source system."""
    src, raw = F.col(source), F.col(text)
    return (F.when(src == "ERP_WEB", tp.parse_day_first(raw))
            .when(src == "SFA_MOBILE", tp.parse_ymd_hms(raw))
            .when(src == "PARTNER_API", tp.parse_iso_utc_keep_clock(raw))
            .otherwise(tp.parse_iso_local(raw)))


def parse_order_times(orders: DataFrame) -> DataFrame:
    """Add ``created_at_parsed`` (failures null) and ``order_date_parsed``.

    Partner orders keep their UTC clock time with the zone dropped, as the
    source system records it; the order date is kept as it is.
    """
    return orders.withColumns({
        "created_at_parsed": order_created_at(),
        "order_date_parsed": F.col("order_date").cast("date"),
    })


def delivery_actual_arrival(vendor: str = "telematics_vendor", text: str = "actual_arrival"):
    v, raw = F.col(vendor), F.col(text)
    return (F.when(v == "TELEMATICS_A", tp.parse_ymd_hms(raw))
            .when(v == "TELEMATICS_B", tp.parse_day_mon_12h(raw))
            .otherwise(tp.parse_iso_local(raw)))


def parse_delivery_times(deliveries: DataFrame) -> DataFrame:
    """Add ``planned_arrival_parsed`` and ``actual_arrival_parsed`` (by vendor format).

    ``delay_minutes`` is left as recorded; it is never recomputed.
    """
    return deliveries.withColumns({
        "planned_arrival_parsed": tp.parse_ymd_hms(F.col("planned_arrival")),
        "actual_arrival_parsed": delivery_actual_arrival(),
    })


def normalize_returns(returns: DataFrame) -> DataFrame:
    """Add ``return_qty_abs``; negative quantities are sign noise. Credit values keep their sign."""
    return returns.withColumn("return_qty_abs", F.abs(F.col("return_qty")))


def normalize_invoices(invoices: DataFrame, tz: str = "Asia/Kolkata") -> DataFrame:
    """Rupees from paise and the creation time in local time.

    ``amount_inr`` and ``detention_charge_inr`` are exact decimals (paise / 100);
    ``created_at_ist`` is ``created_at_utc`` shifted from UTC to ``tz``. Dates
    stay as they are.
    """
    def rupees(col: str):
        return (F.col(col).cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")

    cols = {"amount_inr": rupees("amount")}
    if "detention_charge" in invoices.columns:
        cols["detention_charge_inr"] = rupees("detention_charge")
    cols["created_at_ist"] = tp.utc_text_to_local(F.col("created_at_utc"), tz)
    return invoices.withColumns(cols)

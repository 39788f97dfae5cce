"""Stored responses of the carrier billing API, flattened into records.

The responses are rows of ``api_pages`` (one JSON body per fetch). Bodies are
parsed on the JVM with ``from_json`` against a declared schema and exploded,
so flattening is a narrow, fully distributed step. Error responses, other
endpoints and malformed bodies simply yield no records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INVOICE_ENDPOINT = "/v1/freight_invoices"
CARRIER_ENDPOINT = "/v1/carriers"

# Invoice record as sent. Dates arrive as ISO text and are converted with
# try_cast so that a bad date never voids the rest of the record.
INVOICE_RECORD = (
    "invoice_id STRING, carrier_id STRING, carrier_name STRING, warehouse_code STRING, "
    "route_code STRING, invoice_date STRING, service_date STRING, amount BIGINT, currency STRING, "
    "fuel_surcharge_pct DOUBLE, detention_charge BIGINT, distance_km DOUBLE, weight_kg DOUBLE, "
    "temperature_controlled BOOLEAN, status STRING, created_at_utc STRING"
)
INVOICE_COLUMNS = ["invoice_id", "carrier_id", "carrier_name", "warehouse_code", "route_code",
                   "invoice_date", "service_date", "amount", "currency", "fuel_surcharge_pct",
                   "detention_charge", "distance_km", "weight_kg", "temperature_controlled",
                   "status", "created_at_utc"]

# The record array of an invoice page sits under one of these keys; the first
# non-empty one, in this order, is used.
INVOICE_ARRAY_KEYS = ["invoices", "results", "data"]

CARRIER_RECORD = (
    "carrier_id STRING, name STRING, mode STRING, reefer_capable BOOLEAN, sla_hours INT, "
    "regions ARRAY<STRING>"
)
# A carrier page is a bare array, or an object holding it under the first
# present of these keys.
CARRIER_ARRAY_KEYS = ["carriers", "results", "data"]
CARRIER_FIELDS = ["carrier_id", "name", "mode", "reefer_capable", "sla_hours", "regions"]


def _envelope(record: str, keys: list[str]) -> str:
    """DDL of a JSON object holding arrays of ``record`` under ``keys``."""
    return ", ".join(f"{key} ARRAY<STRUCT<{record}>>" for key in keys)


def _successful(pages: DataFrame, endpoint: str) -> DataFrame:
    return pages.filter((F.col("endpoint") == endpoint) & (F.col("http_status") == 200))


def invoice_records(pages: DataFrame) -> DataFrame:
    """Every invoice record of every successful invoice response, with its position."""
    env = F.from_json(F.col("body"), _envelope(INVOICE_RECORD, INVOICE_ARRAY_KEYS))
    arrays = [F.when(F.size(env[k]) > 0, env[k]) for k in INVOICE_ARRAY_KEYS]
    records = (_successful(pages, INVOICE_ENDPOINT)
               .select("response_id", "fetched_at", F.coalesce(*arrays).alias("_records"))
               .select("response_id", "fetched_at",
                       F.posexplode("_records").alias("record_pos", "_r")))
    fields = []
    for name in INVOICE_COLUMNS:
        value = F.col("_r")[name]
        if name in ("invoice_date", "service_date"):
            value = value.try_cast("date")
        fields.append(value.alias(name))
    return records.select("response_id", "fetched_at", "record_pos", *fields)


def read_invoice_pages(pages: DataFrame, date_from: str | None = "2025-01-01",
                       date_to: str | None = "2026-06-30",
                       keep_position: bool = False) -> DataFrame:
    """One row per invoice record occurrence with ``invoice_date`` in the inclusive range.

    A record repeated by a re-fetched response appears once per response.
    Values are kept as sent; amounts stay in paise. ``None`` leaves a bound open.
    """
    out = invoice_records(pages)
    if date_from is not None:
        out = out.filter(F.col("invoice_date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        out = out.filter(F.col("invoice_date") <= F.lit(date_to).cast("date"))
    if not keep_position:
        out = out.drop("record_pos")
    return out


def _carrier_array(body: Column) -> Column:
    as_array = F.from_json(body, f"ARRAY<STRUCT<{CARRIER_RECORD}>>")
    env = F.from_json(body, _envelope(CARRIER_RECORD, CARRIER_ARRAY_KEYS))
    bare = F.regexp_replace(body, r"^\s+", "").startswith("[")
    return F.when(bare, as_array).otherwise(F.coalesce(*[env[k] for k in CARRIER_ARRAY_KEYS]))


def read_carriers(pages: DataFrame) -> DataFrame:
    """The carrier dimension: one row per carrier id, from its latest response.

    Ties on fetch time go to the larger response id. ``regions`` is kept as
    sent and ``regions_text`` joins it with ``", "``.
    """
    records = (_successful(pages, CARRIER_ENDPOINT)
               .select("response_id", "fetched_at",
                       F.posexplode(_carrier_array(F.col("body"))).alias("pos", "c"))
               .select("response_id", "fetched_at", "pos", "c.*"))
    latest = (records.groupBy("carrier_id")
              .agg(F.max_by(F.struct(*[c for c in CARRIER_FIELDS if c != "carrier_id"]),
                            F.struct("fetched_at", "response_id", "pos")).alias("c"))
              .select("carrier_id", "c.*"))
    return latest.withColumn("regions_text", F.array_join("regions", ", ")).select(
        "carrier_id", "name", "mode", "reefer_capable", "sla_hours", "regions", "regions_text")

"""Incremental merge of newly fetched API responses into the freight invoice table.

The table folder holds numbered versions of the data and, beside each, a
one-row commit record with the high-water mark (latest fetch time and
response id read). A run reads the responses above the mark, keeps the newest
record per invoice (by fetch time, response id and position), merges it with
the current version (a newer record replaces the stored one, a new id is
inserted, nothing is deleted), writes the next version and then its commit
record. A run stopped before the commit record leaves the current version
untouched; the next run simply writes that version again. A run with nothing
new changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.functions.lineage import path_exists
from supplymart.operators.cleaning import normalize_invoices
from supplymart.session import output_root, source_tag
from supplymart.sources.api_pages import INVOICE_COLUMNS, invoice_records
from supplymart.sources.tables import Tables

UPSERT_COLUMNS = ["invoice_id", "carrier_id", "warehouse_code", "invoice_date", "amount_inr", "status",
                  "last_fetched_at"]

_STORED = [*INVOICE_COLUMNS, "last_fetched_at", "last_response_id", "last_record_pos"]


def _commits(spark: SparkSession, table: str) -> DataFrame | None:
    return spark.read.parquet(f"{table}/_commits") if path_exists(spark, f"{table}/_commits") else None


def current_state(spark: SparkSession, table: str) -> tuple[int, object, object]:
    """(version, mark fetch time, mark response id) of the last committed run; version 0 if none."""
    commits = _commits(spark, table)
    if commits is None:
        return 0, None, None
    last = commits.orderBy(F.col("version").desc()).limit(1).collect()
    if not last:
        return 0, None, None
    row = last[0]
    return int(row["version"]), row["mark_fetched_at"], row["mark_response_id"]


def read_invoice_table(spark: SparkSession, table: str) -> DataFrame | None:
    version, _, _ = current_state(spark, table)
    if version == 0:
        return None
    return spark.read.parquet(f"{table}/data/version={version}")


def _newest_per_invoice(rows: DataFrame) -> DataFrame:
    """The newest record of each invoice id (by fetch time, response id, position)."""
    order = F.struct("last_fetched_at", "last_response_id", "last_record_pos")
    return (rows.groupBy("invoice_id")
            .agg(F.max_by(F.struct(*[c for c in _STORED if c != "invoice_id"]), order).alias("_r"))
            .select("invoice_id", "_r.*"))


def upsert_run(spark: SparkSession, pages: DataFrame, table: str, up_to=None) -> int:
    """Merge the responses fetched since the mark into the table; return the version now current.

    ``up_to`` (a fetch time) limits the run to responses fetched at or before it,
    which lets a caller replay history in several runs.
    """
    version, mark_at, mark_id = current_state(spark, table)
    fresh = pages
    if mark_at is not None:
        fresh = fresh.filter((F.col("fetched_at") > F.lit(mark_at))
                             | ((F.col("fetched_at") == F.lit(mark_at)) & (F.col("response_id") > mark_id)))
    if up_to is not None:
        fresh = fresh.filter(F.col("fetched_at") <= F.lit(up_to))
    # The new mark: the latest response read (bounded one-row result).
    top = fresh.agg(F.max(F.struct("fetched_at", "response_id")).alias("m")).collect()[0]["m"]
    if top is None:
        return version
    records = invoice_records(fresh).select(
        *INVOICE_COLUMNS, F.col("fetched_at").alias("last_fetched_at"),
        F.col("response_id").alias("last_response_id"), F.col("record_pos").alias("last_record_pos"))
    stored = read_invoice_table(spark, table)
    merged = records if stored is None else stored.select(*_STORED).unionByName(records)
    newest = _newest_per_invoice(merged)
    new_version = version + 1
    newest.write.mode("overwrite").parquet(f"{table}/data/version={new_version}")
    commit = spark.createDataFrame(
        [(new_version, top["fetched_at"], int(top["response_id"]))],
        "version int, mark_fetched_at timestamp, mark_response_id bigint")
    commit.write.mode("append").parquet(f"{table}/_commits")
    return new_version


def invoice_table_view(spark: SparkSession, table: str) -> DataFrame:
    """The current invoice table with rupee amounts."""
    stored = read_invoice_table(spark, table)
    if stored is None:
        return spark.createDataFrame([], "invoice_id string, carrier_id string, warehouse_code string, "
                                         "invoice_date date, amount_inr decimal(18,2), status string, "
                                         "last_fetched_at timestamp")
    return normalize_invoices(stored).select(*UPSERT_COLUMNS)


def upsert_freight_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge responses fetched since the last run into the stored invoice table and return it."""
    table = f"{output_root(spark)}/{source_tag(base_dir)}/freight_invoices_incremental"
    upsert_run(spark, Tables(spark, base_dir).api_pages, table)
    return invoice_table_view(spark, table)

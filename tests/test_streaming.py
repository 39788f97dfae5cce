"""Streaming jobs: their final results equal the batch jobs, also when files land in steps
and when a job is run again with nothing new."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from supplymart.functions.timeparse import parse_ymd_hms
from supplymart.operators import freight, metrics
from supplymart.plans.listings import competitor_listings
from supplymart.sources.tables import read_table
from supplymart.streaming import ingest, upsert
from tests.conftest import DATA_ROOT
from tests.oracle import rows_equal

SF = os.path.join(DATA_ROOT, "sf0.01")


def _same(a, b):
    cols = a.columns
    rows_equal([tuple(r) for r in a.collect()], [tuple(r) for r in b.select(*cols).collect()], cols)


def _landing(tables, split=None, parts=2):
    """A fresh landing folder with copies of ``tables``; ``split`` is written in ``parts`` files."""
    folder = tempfile.mkdtemp(prefix="supplymart-landing-")
    for name in tables:
        shutil.copy(os.path.join(SF, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    chunks = []
    if split:
        table = pq.read_table(os.path.join(SF, f"{split}.parquet"))
        size = (table.num_rows + parts - 1) // parts
        chunks = [table.slice(i * size, size) for i in range(parts)]
    return folder, chunks


def _land(folder, name, chunk, idx):
    pq.write_table(chunk, os.path.join(folder, f"{name}-{idx:04d}.parquet"))


def test_delivery_otif_stream_equals_batch_after_files_land(spark):
    folder, chunks = _landing(["order_headers", "outlets", "regions"], split="deliveries")
    _land(folder, "deliveries", chunks[0], 1)
    ingest.stream_delivery_otif(spark, folder).collect()
    _land(folder, "deliveries", chunks[1], 2)
    first = ingest.stream_delivery_otif(spark, folder)
    t = {n: read_table(spark, SF, n) for n in ("deliveries", "order_headers", "outlets", "regions")}
    batch = metrics.otif_by_region(t["deliveries"], t["order_headers"], t["outlets"], t["regions"])
    _same(first, batch)
    # A run with nothing new gives the same result.
    _same(ingest.stream_delivery_otif(spark, folder), batch)


def test_route_lateness_daily_stream_equals_batch(spark):
    folder, chunks = _landing([], split="deliveries", parts=3)
    for i, chunk in enumerate(chunks):
        _land(folder, "deliveries", chunk, i)
        got = ingest.stream_route_lateness_daily(spark, folder)
    d = read_table(spark, SF, "deliveries").withColumn("planned_at", parse_ymd_hms(F.col("planned_arrival")))
    batch = (d.filter(F.col("planned_at").isNotNull())
             .groupBy("route_id", F.to_date("planned_at").alias("planned_day"))
             .agg(F.count(F.lit(1)).alias("total_deliveries"),
                  F.count_if(F.col("delay_minutes") > 120).alias("late_over_2hr_count")))
    _same(got, batch)


def test_invoice_ingest_late_refetch_never_overwrites_newer(spark):
    folder, _ = _landing([])
    table = pq.read_table(os.path.join(SF, "api_pages.parquet")).sort_by([("fetched_at", "descending")])
    half = table.num_rows // 2
    # Newest responses land first; the older ones arrive later and must not win.
    _land(folder, "api_pages", table.slice(0, half), 1)
    ingest.stream_invoice_ingest(spark, folder).collect()
    _land(folder, "api_pages", table.slice(half), 2)
    got = ingest.stream_invoice_ingest(spark, folder)
    batch = freight.freight_invoices(read_table(spark, SF, "api_pages"), None, None)
    _same(got, batch)


def test_listing_stream_equals_batch_listings(spark):
    folder, chunks = _landing([], split="site_pages", parts=2)
    for i, chunk in enumerate(chunks):
        _land(folder, "site_pages", chunk, i)
        got = ingest.stream_listing_extract(spark, folder)
    batch = competitor_listings(read_table(spark, SF, "site_pages"))
    _same(got, batch)


def test_upsert_split_runs_equal_one_run_and_rerun_is_noop(spark):
    pages = read_table(spark, SF, "api_pages")
    out = tempfile.mkdtemp(prefix="supplymart-upsert-")
    one = os.path.join(out, "one")
    upsert.upsert_run(spark, pages, one)
    version = upsert.current_state(spark, one)[0]
    assert upsert.upsert_run(spark, pages, one) == version
    cuts = sorted(r.fetched_at for r in pages.select("fetched_at").collect())
    split = os.path.join(out, "split")
    for cut in (cuts[2], cuts[len(cuts) // 2], cuts[-1]):
        upsert.upsert_run(spark, pages, split, up_to=cut)
    _same(upsert.invoice_table_view(spark, split), upsert.invoice_table_view(spark, one))
    streamed = freight.freight_invoices(pages, None, None)
    view = upsert.invoice_table_view(spark, one)
    _same(view.drop("last_fetched_at"), streamed.select(*[c for c in view.columns if c != "last_fetched_at"]))


def test_stream_under_a_new_output_root_starts_from_scratch(spark):
    old = spark.conf.get("supplymart.output.dir")
    try:
        first = ingest.stream_route_lateness_daily(spark, SF).collect()
        spark.conf.set("supplymart.output.dir", tempfile.mkdtemp(prefix="supplymart-out2-"))
        second = ingest.stream_route_lateness_daily(spark, SF).collect()
    finally:
        spark.conf.set("supplymart.output.dir", old)
    assert len(first) > 0 and sorted(first) == sorted(second)

"""Structured Streaming jobs over tables that grow as files land.

Pattern shared by the stateful jobs: a streaming aggregation keeps its state
in Spark's checkpointed state store and runs in ``update`` mode; each
micro-batch's updated rows go to their own folder ``batch_id=<n>`` of the sink,
written with ``overwrite`` so a replayed batch (after a restart) replaces
itself instead of adding rows. The current result is the latest version of
each key across batches, read back as an ordinary batch query. Progress
(offsets, state) lives under the shared checkpoint folder, so a restart
resumes where the last committed batch ended.

``run_until_caught_up`` drives a query with ``availableNow``: it processes all
data present, then stops; a scheduler (or a long-running ``processingTime``
trigger) keeps it current.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplymart.functions.lineage import path_exists
from supplymart.functions.timeparse import parse_ymd_hms
from supplymart.operators import listings as listing_ops
from supplymart.operators.cleaning import clean_outlets, normalize_invoices
from supplymart.operators.freight import latest_invoice_records
from supplymart.operators.metrics import LATE_MINUTES, OTIF_GRACE_MINUTES, otif_rates
from supplymart.session import checkpoint_root, output_root, source_tag
from supplymart.sources import site_pages
from supplymart.sources.api_pages import INVOICE_ENDPOINT, invoice_records
from supplymart.sources.tables import Tables, conform


def table_files_glob(name: str) -> str:
    """File names of one table in a landing folder: ``<name>.parquet`` and ``<name>-<part>.parquet``."""
    return f"{name}{{.parquet,-*.parquet}}"


# Files per micro-batch: a backfill over a large landing folder proceeds in
# bounded batches (availableNow honours the limit) instead of one huge batch.
MAX_FILES_PER_BATCH = 500


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files: int | None = MAX_FILES_PER_BATCH) -> DataFrame:
    """A raw table read as a stream of the Parquet files that land in its folder.

    Each new file of the table (``<name>.parquet`` or ``<name>-<part>.parquet``)
    is picked up once; ``max_files`` bounds the files per micro-batch.
    """
    schema = spark.read.parquet(f"{base_dir.rstrip('/')}/{table_files_glob(name)}").schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", table_files_glob(name))
    # By default a file a week older than the newest is passed over without a word.
    reader = reader.option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return conform(reader.parquet(base_dir), name)


# Version of the state and sink layout; a change of a job's aggregation bumps it
# so that progress saved by an incompatible layout is never resumed.
STATE_VERSION = 1


def stream_paths(spark: SparkSession, base_dir: str, query: str) -> tuple[str, str]:
    """Checkpoint folder and sink folder of one streaming job over one source.

    The checkpoint lives in the shared checkpoint folder and is keyed by its
    sink, so saved progress always belongs to the rows already in that sink.
    """
    sink = f"{output_root(spark)}/{source_tag(base_dir)}/streams/{query}/v{STATE_VERSION}"
    key = hashlib.sha1(sink.encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/supplymart-streams/{query}/{key}", sink


def _per_batch_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def run_until_caught_up(updates: DataFrame, query: str, checkpoint: str, sink: str,
                        output_mode: str = "update") -> None:
    """Process every available input into the per-batch sink, then stop."""
    q = (updates.writeStream.queryName(query).outputMode(output_mode)
         .foreachBatch(_per_batch_sink(sink))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def latest_versions(spark: SparkSession, sink: str, keys: list[str], schema_df: DataFrame) -> DataFrame:
    """Current value of every key: its row from the highest batch that updated it."""
    if not path_exists(spark, sink):
        # Nothing has been committed yet: an empty result with the update schema.
        return spark.createDataFrame([], schema_df.schema)
    rows = spark.read.parquet(sink)
    latest = rows.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, [*keys, "batch_id"]).drop("batch_id")


# ---------------------------------------------------------------- OTIF by region

def _otif_updates(spark: SparkSession, base_dir: str, grace: int) -> DataFrame:
    t = Tables(spark, base_dir)
    deliveries = stream_table(spark, base_dir, "deliveries")
    outlets = clean_outlets(t.outlets).filter(~F.col("is_test")).select("outlet_id", "region_id")
    dims = (t.order_headers.select("order_id", "outlet_id").join(outlets, "outlet_id")
            .join(t.regions.select("region_id", "region_name"), "region_id")
            .select("order_id", "region_id", "region_name"))
    delivered = F.col("delivery_status") == "DELIVERED"
    delay = F.col("delay_minutes")
    # Stream-static join, then per-delivery state: rows and on-time counts.
    return (deliveries.join(dims, "order_id")
            .groupBy("delivery_id", "region_id", "region_name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(delivered & (delay <= grace)).alias("otif_grace"),
                 F.count_if(delivered & (delay <= 0)).alias("otif_strict")))


def stream_delivery_otif(spark: SparkSession, base_dir: str, grace: int = OTIF_GRACE_MINUTES) -> DataFrame:
    """OTIF by outlet region, maintained from deliveries arriving as a stream."""
    checkpoint, sink = stream_paths(spark, base_dir, "stream_delivery_otif")
    updates = _otif_updates(spark, base_dir, grace)
    run_until_caught_up(updates, "stream_delivery_otif", checkpoint, sink)
    per_delivery = latest_versions(spark, sink, ["delivery_id", "region_id", "region_name"], updates)
    return otif_rates(per_delivery.groupBy("region_id", "region_name")).select(
        "region_id", "region_name", "total_deliveries", "otif_count_60min_grace",
        "otif_rate_60min_grace", "otif_rate_strict")


# ---------------------------------------------------------------- daily route lateness

def stream_route_lateness_daily(spark: SparkSession, base_dir: str, late: int = LATE_MINUTES) -> DataFrame:
    """Per route and planned day: deliveries and those over two hours late, from a stream."""
    checkpoint, sink = stream_paths(spark, base_dir, "stream_route_lateness_daily")
    planned = parse_ymd_hms(F.col("planned_arrival"))
    updates = (stream_table(spark, base_dir, "deliveries")
               .withColumn("planned_at", planned)
               .filter(F.col("planned_at").isNotNull())
               .groupBy("route_id", F.window("planned_at", "1 day").alias("day"))
               .agg(F.count(F.lit(1)).alias("total_deliveries"),
                    F.count_if(F.col("delay_minutes") > late).alias("late_over_2hr_count"))
               .select("route_id", F.col("day.start").cast("date").alias("planned_day"),
                       "total_deliveries", "late_over_2hr_count"))
    run_until_caught_up(updates, "stream_route_lateness_daily", checkpoint, sink)
    return latest_versions(spark, sink, ["route_id", "planned_day"], updates).select(
        "route_id", "planned_day", "total_deliveries", "late_over_2hr_count")


# ---------------------------------------------------------------- invoice ingest

INGEST_COLUMNS = ["invoice_id", "carrier_id", "warehouse_code", "route_code", "invoice_date", "amount",
                  "amount_inr", "detention_charge_inr", "status", "created_at_ist"]


def stream_invoice_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep one row per invoice id current from API responses arriving as a stream.

    The state holds, per invoice, the record of the latest response
    (``max_by`` over fetched time, response id and position), so an older
    response arriving late never replaces a newer record. Successful invoice
    responses whose body does not parse are set aside in a quarantine folder.
    """
    checkpoint, sink = stream_paths(spark, base_dir, "stream_invoice_ingest")
    pages = stream_table(spark, base_dir, "api_pages")
    updates = latest_invoice_records(invoice_records(pages))
    run_until_caught_up(updates, "stream_invoice_ingest", checkpoint, sink)

    bad_checkpoint, bad_sink = stream_paths(spark, base_dir, "stream_invoice_ingest_quarantine")
    malformed = pages.filter((F.col("endpoint") == INVOICE_ENDPOINT) & (F.col("http_status") == 200)
                             & F.try_parse_json("body").isNull())
    run_until_caught_up(malformed, "stream_invoice_ingest_quarantine", bad_checkpoint, bad_sink,
                        output_mode="append")

    current = latest_versions(spark, sink, ["invoice_id"], updates)
    return normalize_invoices(current).select(*INGEST_COLUMNS)


# ---------------------------------------------------------------- listing extract

STREAM_LISTING_COLUMNS = ["url", "position", "listing_id", "city", "title_raw", "price_inr", "mrp_inr",
                          "availability"]


def _listing_batch(source_dir: str, sink: str):
    """Extract the listings of one micro-batch of pages and record which pages it saw."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pages = conform(spark.read.parquet(f"{source_dir.rstrip('/')}/{table_files_glob('site_pages')}"),
                        "site_pages")
        fresh = batch.filter((F.col("http_status") == 200) & F.col("city").isNotNull() & ~F.col("url").contains("?"))
        fresh = site_pages.keep_allowed(fresh, site_pages.robots_rules(pages))
        manifest = fresh.select("url", "page_id", "fetched_at", site_pages.page_count(F.col("html")).alias("page_count"))
        manifest.write.mode("overwrite").parquet(f"{sink}/pages/batch_id={batch_id}")
        cards = listing_ops.read_cards(fresh)
        listings = listing_ops.extract_listings(cards)
        listings.write.mode("overwrite").parquet(f"{sink}/listings/batch_id={batch_id}")

    return write


def stream_listing_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Competitor listings kept current from stored pages arriving as a stream.

    Only successful city pages without a query string that the robots rules
    allow are extracted, and pages that later rules forbid leave the result. A page
    seen again replaces its earlier listings; the current table keeps each URL's
    latest fetch, limited to first pages and the page URLs they list.
    """
    checkpoint, sink = stream_paths(spark, base_dir, "stream_listing_extract")
    pages = stream_table(spark, base_dir, "site_pages")
    q = (pages.writeStream.queryName("stream_listing_extract")
         .foreachBatch(_listing_batch(base_dir, sink))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if not path_exists(spark, f"{sink}/pages"):
        return spark.createDataFrame([], "url string, position int, listing_id string, city string, "
                                         "title_raw string, price_inr decimal(18,2), "
                                         "mrp_inr decimal(18,2), availability string")
    stored = conform(spark.read.parquet(f"{base_dir.rstrip('/')}/{table_files_glob('site_pages')}"), "site_pages")
    rows = spark.read.parquet(f"{sink}/listings")
    seen = site_pages.keep_allowed(spark.read.parquet(f"{sink}/pages"), site_pages.robots_rules(stored))
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    # One row per page URL: the window runs over the fetches of a single page.
    latest = (seen.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
              .select("url", "page_id", "page_count"))
    first = latest.filter(F.col("url").endswith("/index.html"))
    count = F.coalesce("page_count", F.lit(1))
    later_pages = F.when(count >= 2, F.sequence(F.lit(2), count)).otherwise(F.array().cast("array<int>"))
    pages_listed = (first.select(F.regexp_replace("url", r"index\.html$", "").alias("_base"),
                                 F.explode(later_pages).alias("_p"))
                    .select(F.concat("_base", F.lit("index_p"), F.col("_p").cast("string"),
                                     F.lit(".html")).alias("url")))
    keep = latest.join(pages_listed.withColumn("_listed", F.lit(True)).distinct(), "url", "left") \
        .filter(F.col("url").endswith("index.html") | F.col("_listed").isNotNull()) \
        .select("url", "page_id")
    return rows.join(keep, ["url", "page_id"]).select(*STREAM_LISTING_COLUMNS)

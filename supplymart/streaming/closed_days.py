"""On-time-in-full per region and planned day from a stream, where each day closes after a week.

A micro-batch adds its records to the running counts of the open days. A day that
the batch's latest record has left a week behind leaves them for the table of
closed days, so what a batch carries on doesn't grow with time. Records that
arrive after their day has closed go to a table of their own and are reported as
corrections. Whether a record is late depends on its own times alone, never on
how far the stream has got.

Each table has one folder per micro-batch, and a batch that is run again after a
stop replaces its own folders. The open counts are written last: a batch is
finished once they are there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.functions.arith import ratio
from supplymart.functions.lineage import folder_names, path_exists
from supplymart.operators.cleaning import clean_outlets
from supplymart.operators.metrics import OTIF_GRACE_MINUTES
from supplymart.sources.tables import Tables
from supplymart.streaming.ingest import stream_paths, stream_table

# Days from a planned day's midnight until it closes.
DAYS_OPEN = 7

KEYS = ["region_id", "planned_day"]
COUNTS = "region_id bigint, planned_day date, records bigint, otif bigint"


def _order_regions(t: Tables) -> DataFrame:
    outlets = clean_outlets(t.outlets).filter(~F.col("is_test")).select("outlet_id", "region_id")
    return (t.order_headers.select("order_id", "outlet_id").join(outlets, "outlet_id")
            .join(t.regions.select("region_id"), "region_id").select("order_id", "region_id"))


def _batch_writer(regions: DataFrame, sink: str, grace: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def save(rows: DataFrame, table: str) -> None:
            rows.write.mode("overwrite").parquet(f"{sink}/{table}/batch_id={batch_id}")

        on_time = F.coalesce((F.col("delivery_status") == "DELIVERED") & (F.col("delay_minutes") <= grace), F.lit(False))
        records = batch.join(regions, "order_id").select(
            "record_id", "delivery_id", "order_id", "region_id", F.to_date("planned_arrival").alias("planned_day"),
            "received_at", on_time.alias("on_time"))
        closes = F.date_add("planned_day", DAYS_OPEN)
        late = F.to_date("received_at") >= closes
        save(records.filter(late), "late")
        counts = (records.filter(~late).groupBy(*KEYS)
                  .agg(F.count(F.lit(1)).alias("records"), F.count_if("on_time").alias("otif")))
        before = f"{sink}/open/batch_id={batch_id - 1}"
        if path_exists(spark, before):
            counts = (counts.unionByName(spark.read.schema(COUNTS).parquet(before))
                      .groupBy(*KEYS).agg(F.sum("records").alias("records"), F.sum("otif").alias("otif")))
        reached = batch.agg(F.to_date(F.max("received_at"))).first()[0]
        closed = F.coalesce(closes <= F.lit(reached).cast("date"), F.lit(False))
        save(counts.filter(closed), "closed")
        save(counts.filter(~closed), "open")

    return write


def otif_with_corrections(spark: SparkSession, sink: str) -> DataFrame:
    """Counts of every region and day when it closed (or so far), and those of its late records."""
    finished = [int(name.split("=")[1]) for name in folder_names(spark, f"{sink}/open") if name.startswith("batch_id=")]
    if finished:
        upto = F.col("batch_id") <= max(finished)
        counts = (spark.read.schema(COUNTS).parquet(f"{sink}/open/batch_id={max(finished)}")
                  .unionByName(spark.read.parquet(f"{sink}/closed").filter(upto).drop("batch_id")))
        late = spark.read.parquet(f"{sink}/late").filter(upto).select(
            *KEYS, F.lit(1).cast("long").alias("late_records"), F.col("on_time").cast("long").alias("late_otif"))
    else:
        counts = spark.createDataFrame([], COUNTS)
        late = counts.select(*KEYS, F.col("records").alias("late_records"), F.col("otif").alias("late_otif"))
    total = lambda c, name: F.coalesce(F.sum(c), F.lit(0)).alias(name)
    return (counts.unionByName(late, allowMissingColumns=True).groupBy(*KEYS)
            .agg(total("records", "records_at_close"), total("otif", "otif_at_close"), total("late_records", "late_records"),
                 total("late_otif", "late_otif"))
            .select(*KEYS, "records_at_close", "otif_at_close",
                    ratio(F.col("otif_at_close"), F.col("records_at_close")).alias("otif_rate_at_close"),
                    "late_records", "late_otif",
                    ratio(F.col("otif_at_close") + F.col("late_otif"),
                          F.col("records_at_close") + F.col("late_records")).alias("otif_rate_final")))


def stream_delivery_otif_late_rows(spark: SparkSession, base_dir: str, grace: int = OTIF_GRACE_MINUTES) -> DataFrame:
    """OTIF per region and planned day as each day closed, with later records as corrections."""
    checkpoint, sink = stream_paths(spark, base_dir, "stream_delivery_otif_late_rows")
    query = (stream_table(spark, base_dir, "delivery_feed").writeStream.queryName("stream_delivery_otif_late_rows")
             .foreachBatch(_batch_writer(_order_regions(Tables(spark, base_dir)), sink, grace))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return otif_with_corrections(spark, sink)


# Reference SQL (DuckDB) for the job above.
DELIVERY_OTIF_LATE_ROWS_SQL = """
WITH records AS (
  SELECT region_id, CAST(planned_arrival AS DATE) AS planned_day,
         received_at >= CAST(planned_arrival AS DATE) + INTERVAL 7 DAY AS late,
         coalesce(delivery_status = 'DELIVERED' AND delay_minutes <= 60, false) AS on_time
  FROM delivery_feed JOIN order_headers USING (order_id) JOIN outlets USING (outlet_id) JOIN regions USING (region_id)
  WHERE is_deleted = 0 AND NOT starts_with(outlet_code, 'TST')),
counts AS (
  SELECT region_id, planned_day, COUNT(*) FILTER (NOT late) AS n, COUNT(*) FILTER (NOT late AND on_time) AS good,
         COUNT(*) FILTER (late) AS late_n, COUNT(*) FILTER (late AND on_time) AS late_good
  FROM records GROUP BY ALL)
SELECT region_id, planned_day, n AS records_at_close, good AS otif_at_close, good / nullif(n, 0) AS otif_rate_at_close,
       late_n AS late_records, late_good AS late_otif, (good + late_good) / (n + late_n) AS otif_rate_final
FROM counts
"""

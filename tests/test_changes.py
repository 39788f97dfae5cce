"""Daily service by date range, fill-rate drivers, the price audit and OTIF with late records."""

import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from supplymart.operators import changes
from supplymart.plans import changes as jobs
from supplymart.sources.dated_table import DatedTable, newest_ranges
from supplymart.sources.tables import read_table
from supplymart.streaming import closed_days
from tests.conftest import DATA_ROOT
from tests.oracle import assert_matches_sql

SF = os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture
def new_output(spark):
    """An output folder of this test's own, so that stored tables start empty."""
    old = spark.conf.get("supplymart.output.dir")
    spark.conf.set("supplymart.output.dir", tempfile.mkdtemp(prefix="supplymart-out-"))
    yield
    spark.conf.set("supplymart.output.dir", old)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), [(jobs.fill_rate_change_drivers, jobs.FILL_RATE_CHANGE_DRIVERS_SQL),
                                          (jobs.price_change_audit, jobs.PRICE_CHANGE_AUDIT_SQL),
                                          (jobs.refresh_daily_outlet_service, jobs.DAILY_OUTLET_SERVICE_SQL),
                                          (closed_days.stream_delivery_otif_late_rows,
                                           closed_days.DELIVERY_OTIF_LATE_ROWS_SQL)])
def test_jobs_equal_their_statements(spark, new_output, scale, job, sql):
    base = os.path.join(DATA_ROOT, scale)
    assert_matches_sql(job(spark, base), sql, base)


def test_daily_service_is_the_same_for_any_split_and_order_of_dates(spark, new_output):
    for between in [("2026-01-01", None), (None, "2025-06-01"), ("2025-05-01", "2026-02-01"), ("2025-06-10", "2025-06-11")]:
        table = jobs.refresh_daily_outlet_service(spark, SF, between)
    assert_matches_sql(table, jobs.DAILY_OUTLET_SERVICE_SQL, SF)


def test_dates_without_source_rows_leave_the_table(spark):
    schema = "v int, day date"
    table = DatedTable(spark, tempfile.mkdtemp(prefix="supplymart-dated-"), schema, "day")
    rows = lambda *days: spark.createDataFrame([(v, dt.date(2026, 1, d)) for v, d in days], schema)
    read = lambda: sorted((r.v, r.day.day) for r in table.read().collect())
    assert read() == []
    table.replace(rows((1, 1), (1, 2), (1, 3), (1, 3)), (None, None))
    opened = table.read()
    table.replace(rows((2, 3)), ("2026-01-02", "2026-01-04"))
    assert read() == [(1, 1), (2, 3)] and opened.count() == 4
    with pytest.raises(ValueError, match="outside"):
        table.replace(rows((3, 2), (3, 9)), ("2026-01-02", "2026-01-04"))
    assert read() == [(1, 1), (2, 3)]
    table.replace(rows(), ("2026-01-01", "2026-01-02"))
    assert read() == [(2, 3)]


def test_contributions_add_up_to_the_change(spark):
    got = jobs.fill_rate_change_drivers(spark, SF)
    sums = got.groupBy("region_id", "week_start", "dimension").agg(
        F.sum("contribution").alias("sum"), F.first(F.col("fill_rate") - F.col("previous_fill_rate")).alias("change"))
    assert sums.count() > 100
    assert sums.filter("abs(sum - change) > 1e-9").count() == 0


def test_price_audit_statuses(spark):
    day, other = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    history = [(1, day, "10"), (2, day, "10"), (2, day, "12"), (3, day, "10"), (4, day, "10"), (6, day, "10"), (7, other, "5")]
    log = [(2, day, "12", "INR", None), (2, day, "99", "INR", "TAX_CHANGE"), (3, day, "11", "INR", None),
           (4, day, "10", "inr", None), (4, day, "10", None, None), (4, day, "10", "USD", None), (5, day, "10", "INR", "CORRECTION"),
           (6, day, None, "INR", None), (7, day, "5", "INR", None)]
    windows = spark.createDataFrame([(p, d, Decimal(m)) for p, d, m in history],
                                    "product_id long, effective_from date, mrp_inr decimal(18,2)")
    entries = spark.createDataFrame([(p, d, m and Decimal(m), c, r) for p, d, m, c, r in log],
                                    "product_id long, effective_from date, mrp decimal(18,2), currency string, change_reason string")
    got = {(r.product_id, r.effective_from): tuple(r)[2:] for r in changes.price_change_audit(windows, entries).collect()}
    assert got == {(1, day): (1, 0, "NOT_LOGGED", False), (2, day): (2, 2, "AGREES", True), (3, day): (1, 1, "DIFFERS", False),
                   (4, day): (1, 3, "DIFFERS", False), (5, day): (0, 1, "NOT_APPLIED", True), (6, day): (1, 1, "DIFFERS", False),
                   (7, day): (0, 1, "NOT_APPLIED", False), (7, other): (1, 0, "NOT_LOGGED", False)}


def test_otif_stream_resumes_closes_days_and_takes_files_in_any_order(spark, new_output):
    folder = tempfile.mkdtemp(prefix="supplymart-landing-")
    for name in ("order_headers", "outlets", "regions"):
        shutil.copy(os.path.join(SF, f"{name}.parquet"), folder)
    feed = pq.read_table(os.path.join(SF, "delivery_feed.parquet")).sort_by("received_at")
    size = feed.num_rows // 4 + 1
    for part in (0, 2, 1, 3):
        pq.write_table(feed.slice(part * size, size), os.path.join(folder, f"delivery_feed-{part}.parquet"))
        got = closed_days.stream_delivery_otif_late_rows(spark, folder)
    assert_matches_sql(got, closed_days.DELIVERY_OTIF_LATE_ROWS_SQL, SF)
    _, sink = closed_days.stream_paths(spark, folder, "stream_delivery_otif_late_rows")
    carried = spark.read.parquet(f"{sink}/open/batch_id=3")
    last = read_table(spark, SF, "delivery_feed").agg(F.to_date(F.max("received_at"))).first()[0]
    assert all(r.planned_day + dt.timedelta(days=7) > last for r in carried.collect())
    assert read_table(spark, SF, "delivery_feed").join(
        spark.read.parquet(f"{sink}/late"), "record_id", "left_semi").count() > 0


def test_newer_runs_take_their_dates_from_older_ones():
    runs = [("d", "04", "05"), ("c", "02", "06"), ("b", "05", "09"), ("a", "01", "10")]
    assert newest_ranges(runs) == [("d", "04", "05"), ("c", "02", "04"), ("c", "05", "06"), ("b", "06", "09"),
                                   ("a", "01", "02"), ("a", "09", "10")]

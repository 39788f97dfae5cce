"""Sketch queries against exact counts, clusters against union-find, ranking against a sort."""

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from supplymart.functions.ranking import global_rank
from supplymart.operators import clusters, sketches
from supplymart.operators.cleaning import clean_outlets
from supplymart.sources.tables import read_table
from tests.conftest import DATA_ROOT


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_outlets_within_bounds(spark, scale):
    orders = read_table(spark, os.path.join(DATA_ROOT, scale), "order_headers")
    got = {r.month: r for r in sketches.approx_ordering_outlets_by_month(orders).collect()}
    exact = {r.month: r for r in orders.groupBy(F.trunc("order_date", "month").alias("month"))
             .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("outlet_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for month, e in exact.items():
        g = got[month]
        assert g.orders == e.orders
        if e.n < 100:
            assert g.approx_outlets == e.n
        else:
            assert abs(g.approx_outlets - e.n) <= 0.05 * e.n


def test_exact_below_threshold_on_small_rows(spark):
    rows = [(i, i % 7, "2026-01-05") for i in range(50)] + [(100 + i, None, "2026-02-01") for i in range(3)]
    orders = spark.createDataFrame(rows, "order_id bigint, outlet_id bigint, d string") \
        .withColumn("order_date", F.col("d").cast("date"))
    got = {str(r.month): (r.orders, r.approx_outlets) for r in sketches.approx_ordering_outlets_by_month(orders).collect()}
    assert got == {"2026-01-01": (50, 7), "2026-02-01": (3, 0)}


def test_delay_percentiles_positions(spark):
    deliveries = read_table(spark, os.path.join(DATA_ROOT, "sf0.01"), "deliveries")
    got = {r.route_id: r for r in sketches.delay_percentiles_by_route(deliveries).collect()}
    delays = defaultdict(list)
    for r in deliveries.select("route_id", "delay_minutes").collect():
        if r.delay_minutes is not None:
            delays[r.route_id].append(r.delay_minutes)
    assert set(got) == set(delays)
    for route, values in delays.items():
        values.sort()
        n = len(values)
        g = got[route]
        assert g.delay_count == n
        tolerance = max(1, 0.01 * n)
        for q, value in ((0.5, g.p50_delay_minutes), (0.9, g.p90_delay_minutes), (0.95, g.p95_delay_minutes)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            assert positions and min(abs(p - target) for p in positions) <= tolerance


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_frequent_products_against_exact_shares(spark, scale):
    lines = read_table(spark, os.path.join(DATA_ROOT, scale), "order_lines")
    counts = Counter(r.product_id for r in lines.select("product_id").collect())
    total = sum(counts.values())
    got = {r.product_id: r.line_share for r in sketches.frequent_products(lines).collect()}
    for product, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert product in got
        if share < 0.009:
            assert product not in got
        if product in got:
            assert abs(got[product] - share) <= 0.001


def _union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = defaultdict(list)
    for r in rows:
        find(("o", r.outlet_id))
        for key in (("g", r.gst_number), ("p", r.phone)):
            if key[1] is not None:
                owners[key].append(r.outlet_id)
    for ids in owners.values():
        for other in ids[1:]:
            a, b = find(("o", ids[0])), find(("o", other))
            if a != b:
                parent[a] = b
    groups = defaultdict(list)
    for r in rows:
        groups[find(("o", r.outlet_id))].append(r.outlet_id)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duplicate_clusters_equal_union_find(spark, scale):
    active = clean_outlets(read_table(spark, os.path.join(DATA_ROOT, scale), "outlets"))
    got = {r.outlet_id: (r.cluster_id, r.cluster_size) for r in clusters.outlet_duplicate_clusters(active).collect()}
    assert got == _union_find_clusters(active.collect())


def test_clusters_follow_long_chains(spark):
    # A chain 1-2 (phone a), 2-3 (tax b), 3-4 (phone c), plus a loner and a pair.
    rows = [(1, None, "a"), (2, "b", "a"), (3, "b", "c"), (4, None, "c"), (5, None, None), (6, "z", None), (7, "z", "q")]
    active = spark.createDataFrame(rows, "outlet_id bigint, gst_number string, phone string")
    got = {r.outlet_id: (r.cluster_id, r.cluster_size) for r in clusters.outlet_duplicate_clusters(active).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 6: (6, 2), 7: (6, 2)}


def test_global_rank_equals_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 1000).alias("v"), F.col("id").alias("k")) \
        .repartition(7)
    ranked = {r.k: r.rank for r in global_rank(df, [F.col("v").asc(), F.col("k").asc()]).collect()}
    expected = {r.k: r.rn for r in df.select("k", F.row_number().over(Window.orderBy("v", "k")).alias("rn")).collect()}
    assert ranked == expected


def test_profile_tables_against_pandas(spark):
    import pandas as pd

    from supplymart.plans.analysis import profile_tables

    base = os.path.join(DATA_ROOT, "odd")
    got = {(r.table_name, r.column_name): r for r in profile_tables(spark, base).collect()}
    for table in ("outlets", "site_pages", "api_pages", "order_lines"):
        frame = pd.read_parquet(os.path.join(base, f"{table}.parquet"))
        for col in frame.columns:
            r = got[(table, col)]
            values = frame[col]
            assert r.row_count == len(frame)
            assert r.null_count == int(values.isna().sum())
            assert r.distinct_count == values.dropna().nunique()

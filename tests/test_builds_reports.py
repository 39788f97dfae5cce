"""Mart builds (rerun and restart), report edge cases and the risk model's held-out accuracy."""

import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from supplymart.operators import freight, risk
from supplymart.plans import builds, listings
from supplymart.sources.tables import read_table
from tests.conftest import DATA_ROOT

SF = os.path.join(DATA_ROOT, "sf0.01")


def _billed(spark, totals):
    return spark.createDataFrame(
        [(i + 1, f"WH0{i + 1}", None if t is None else Decimal(t), None if t is None else 2.0)
         for i, t in enumerate(totals)],
        "warehouse_id bigint, warehouse_code string, total_freight_cost_inr decimal(28,2), "
        "freight_cost_per_delivered_each_inr double")


def test_freight_fallback_never_mixes_sources(spark):
    proxy = spark.createDataFrame([(1, 0.5), (3, 0.7)], "warehouse_id bigint, fuel_cost_per_delivered_each_inr double")
    some = sorted(freight.freight_with_fallback(_billed(spark, ["10", None, None]), proxy).collect())
    assert [r.cost_source for r in some] == ["billed"] * 3
    assert [r.cost_per_delivered_each_inr for r in some] == [2.0, None, None]
    none = sorted(freight.freight_with_fallback(_billed(spark, [None, None, None]), proxy).collect())
    assert [r.cost_source for r in none] == ["proxy"] * 3
    assert [r.cost_per_delivered_each_inr for r in none] == [0.5, None, 0.7]


def test_risk_model_beats_chance_on_held_out_deliveries(spark):
    t = {n: read_table(spark, os.path.join(DATA_ROOT, "sf0.1"), n) for n in ("deliveries", "order_headers", "outlets")}
    scored = risk.late_delivery_risk(t["deliveries"], t["order_headers"], t["outlets"])
    auc = risk.holdout_auc(scored)
    base_rate = scored.filter("split = 'test'").agg(F.avg(F.col("late_over_2hr").cast("double"))).first()[0]
    assert 0 < base_rate < 1
    assert auc > 0.6

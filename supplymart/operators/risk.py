"""Late-delivery risk: a logistic model of arriving more than two hours late.

Features known before dispatch: route, warehouse, telematics vendor, planned
hour, weekday and month, and the outlet's region. Categorical features are
one-hot encoded; the model is Spark ML logistic regression, trained on a
deterministic hash split of delivery ids so that reruns give the same model.
Every delivery with a planned arrival is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplymart.functions.timeparse import parse_ymd_hms
from supplymart.operators.metrics import LATE_MINUTES

CATEGORICAL = ["route", "warehouse", "vendor", "region", "planned_hour", "planned_weekday",
               "planned_month"]
# One delivery id in this many is held out for evaluation.
HOLDOUT_BUCKETS = 5


def _category(col: str):
    """A feature value as text; a missing value is its own category."""
    return F.coalesce(F.col(col).cast("string"), F.lit("unknown"))


def delivery_features(deliveries: DataFrame, orders: DataFrame, outlets: DataFrame) -> DataFrame:
    """One row per delivery id: categorical features, the late label and the split."""
    planned = parse_ymd_hms(F.col("planned_arrival"))
    per_delivery = (deliveries.groupBy("delivery_id")
                    .agg(F.first("order_id").alias("order_id"), F.first("route_id").alias("route_id"),
                         F.first("warehouse_id").alias("warehouse_id"),
                         F.first("telematics_vendor").alias("telematics_vendor"),
                         F.first(planned, ignorenulls=True).alias("planned_at"),
                         F.first("delay_minutes", ignorenulls=True).alias("delay_minutes")))
    region = (orders.select("order_id", "outlet_id")
              .join(outlets.select("outlet_id", "region_id"), "outlet_id", "left")
              .select("order_id", "region_id"))
    return (per_delivery.join(region, "order_id", "left")
            .filter(F.col("planned_at").isNotNull())
            .select("delivery_id", "route_id", "warehouse_id", "telematics_vendor", "delay_minutes",
                    F.hour("planned_at").alias("_h"), F.dayofweek("planned_at").alias("_d"),
                    F.month("planned_at").alias("_m"), "region_id")
            .select("*", _category("route_id").alias("route"), _category("warehouse_id").alias("warehouse"),
                    _category("telematics_vendor").alias("vendor"), _category("region_id").alias("region"),
                    _category("_h").alias("planned_hour"), _category("_d").alias("planned_weekday"),
                    _category("_m").alias("planned_month"),
                    F.when(F.col("delay_minutes").isNotNull(),
                           (F.col("delay_minutes") > LATE_MINUTES).cast("double")).alias("label"),
                    F.when(F.abs(F.xxhash64("delivery_id")) % HOLDOUT_BUCKETS == 0, "test")
                    .otherwise("train").alias("split")))


def risk_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def late_delivery_risk(deliveries: DataFrame, orders: DataFrame, outlets: DataFrame) -> DataFrame:
    """Every delivery with a planned arrival, scored with the risk of arriving over two hours late.

    The model is fitted on the training split of deliveries whose delay is
    known; ``split`` tells which rows were held out.
    """
    features = delivery_features(deliveries, orders, outlets)
    train = features.filter((F.col("split") == "train") & F.col("label").isNotNull())
    model = risk_pipeline().fit(train)
    scored = model.transform(features)
    return scored.select(
        "delivery_id", "route_id", "warehouse_id", "telematics_vendor", "region_id",
        F.col("_h").alias("planned_hour"), "delay_minutes",
        F.col("label").cast("boolean").alias("late_over_2hr"),
        vector_element(F.col("probability"), 1).alias("late_risk"), "split")


def vector_element(vector, index: int):
    """One element of an ML vector column, JVM-side."""
    return vector_to_array(vector)[index]


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on the held-out split (an action)."""
    test = scored.filter((F.col("split") == "test") & F.col("late_over_2hr").isNotNull())
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="late_risk", labelCol="_label")
    return evaluator.evaluate(test.withColumn("_label", F.col("late_over_2hr").cast("double")))

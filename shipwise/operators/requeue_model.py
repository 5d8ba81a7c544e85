"""A model of which queued shipments will be sent back for requeue.

Past export attempts label shipments (requeued at least once or never); the
features describe the shipment as the queue sees it: its flags, its lines,
its carrier promises and its state flags. Training and scoring are Spark ML
(logistic regression over assembled feature vectors), so both run on the
executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.config import ReportConfig
from shipwise.operators.shipments import distinct_lines, pending_shipments, shipment_current
from shipwise.sources.tables import Warehouse

FEATURES = [
    "flags", "queues", "gift", "priority", "lines", "skus", "units", "promises", "methods",
    "max_days_in_transit", "backorder", "drop_ship", "hold", "temp_hold", "authorized_hour",
]


def shipment_features(wh: Warehouse) -> DataFrame:
    """One row of numeric features per shipment with a current state (NULLs as 0)."""
    flags = wh.exporting_flags.groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("flags"),
        F.count_distinct("work_type_id").alias("queues"),
        F.max(F.coalesce("is_gb", F.lit(0))).alias("gift"),
        # P1 (rush) .. P5 (bulk); codes are compared without case or spaces
        F.min(F.regexp_extract(F.upper(F.trim("priority_code")), r"^P(\d)", 1).cast("int")).alias("priority"),
    )
    lines = distinct_lines(wh).groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("sku").alias("skus"),
        F.sum(F.coalesce("quantity", F.lit(0))).alias("units"),
    )
    promises = wh.proship_shipment_lookup.groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("promises"),
        F.count_distinct(F.upper(F.trim("requested_ship_method"))).alias("methods"),
        F.max("expected_days_in_transit").alias("max_days_in_transit"),
    )
    state = shipment_current(wh, ["authorized", "is_backorder", "is_drop_ship", "is_hold", "is_temp_hold"]).select(
        "shipment_id",
        F.col("is_backorder").alias("backorder"), F.col("is_drop_ship").alias("drop_ship"),
        F.col("is_hold").alias("hold"), F.col("is_temp_hold").alias("temp_hold"),
        F.hour("authorized").alias("authorized_hour"),
    )
    joined = state.join(flags, "shipment_id", "left").join(lines, "shipment_id", "left").join(promises, "shipment_id", "left")
    return joined.select("shipment_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def requeue_labels(wh: Warehouse) -> DataFrame:
    """Shipments with export attempts, labelled 1 when any attempt was a requeue."""
    return wh.exporting_shipments.groupBy("shipment_id").agg(
        F.max(F.when(F.col("requeue") == 1, 1.0).otherwise(0.0)).alias("label")
    )


def training_set(wh: Warehouse) -> DataFrame:
    return shipment_features(wh).join(requeue_labels(wh), "shipment_id")


def fit(train: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Scale the features and fit a logistic regression on `train` (features + label)."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50),
    ])
    return pipeline.fit(train)


def area_under_roc(model: PipelineModel, test: DataFrame) -> float:
    """Held-out area under the ROC curve."""
    return BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))


def requeue_risk_model(wh: Warehouse, cfg: ReportConfig, seed: int = 7) -> DataFrame:
    """Requeue probability of each pending queue shipment, from a model of past attempts."""
    model = fit(training_set(wh))
    queued = pending_shipments(wh, cfg).select("shipment_id").distinct()
    scored = model.transform(shipment_features(wh).join(queued, "shipment_id", "left_semi"))
    return scored.select(
        "shipment_id",
        vector_to_array("probability")[1].alias("requeue_probability"),
        F.col("prediction").cast("int").alias("predicted_requeue"),
    )

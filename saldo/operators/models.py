"""Learned and statistical movement scores.

``movement_failure_model`` learns which requests end up failed, from what is
known when a movement is requested (type, amount, hour, weekday, the
account's status and age), and scores every movement. It trains a Spark ML
logistic regression: features are assembled by JVM transformers and the
optimiser aggregates gradients across partitions, so training scales with
the cluster. The split into training and held-out rows is a hash of the
movement's source and id, so it never depends on partitioning.

``movement_anomaly_scores`` flags amounts far from their account's usual
amounts, with a robust z-score: distance to the account's median in units of
its interquartile spread. Quantiles come from mergeable sketches, so the
busiest account is summarised map-side like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.keys import strip_blanks
from saldo.storage import stored

FAILED = "failed"


@dataclass(frozen=True)
class FailureModel:
    model: PipelineModel
    held_out_auc: float
    scores: DataFrame


def _normalised(column: str) -> F.Column:
    return F.lower(strip_blanks(F.col(column)))


def movement_features(consolidated: DataFrame, accounts: DataFrame) -> DataFrame:
    """Request-time features of every movement, with its failure label where known.

    ``label`` is 1.0 for failed, 0.0 for completed, null for pending or
    unknown outcomes (scored, never trained on).
    """
    owners = accounts.select(
        "account_id",
        F.coalesce(_normalised("status"), F.lit("unknown")).alias("account_status"),
        "created_at",
    )
    rows = consolidated.join(owners, "account_id", "left")
    status = _normalised("status")
    label = F.when(status == FAILED, 1.0).when(status == "completed", 0.0)
    age_days = F.datediff(F.to_date("requested_at"), F.to_date("created_at"))
    return rows.select(
        "source_table",
        "id",
        "account_id",
        F.coalesce(F.col("transaction_type"), F.lit("unknown")).alias("kind"),
        F.log1p(F.greatest(F.coalesce(F.col("amount").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        F.col("amount").isNull().cast("double").alias("amount_missing"),
        F.coalesce(F.hour("requested_at"), F.lit(-1)).cast("double").alias("hour"),
        F.coalesce(F.dayofweek("requested_at"), F.lit(0)).cast("double").alias("weekday"),
        F.coalesce(F.col("account_status"), F.lit("unknown")).alias("account_status"),
        F.coalesce(age_days, F.lit(0)).cast("double").alias("account_age_days"),
        label.alias("label"),
        (F.pmod(F.xxhash64("source_table", "id"), F.lit(5)) == 0).alias("held_out"),
    )


def movement_failure_model(consolidated: DataFrame, accounts: DataFrame, max_iter: int = 50) -> FailureModel:
    """Train on labelled movements outside the held-out fifth and score every movement.

    ``scores`` has one row per movement: source_table, id, account_id,
    failure_risk (probability of failure), held_out. The features are stored
    first, as fitting, testing and scoring each read them.
    """
    features = stored(movement_features(consolidated, accounts), "failure_model")
    estimator = Pipeline(
        stages=[
            StringIndexer(inputCols=["kind", "account_status"], outputCols=["kind_ix", "status_ix"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["kind_ix", "status_ix"], outputCols=["kind_vec", "status_vec"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["kind_vec", "status_vec", "log_amount", "amount_missing", "hour", "weekday", "account_age_days"],
                outputCol="features",
            ),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.001),
        ]
    )
    labelled = features.where(F.col("label").isNotNull())
    model = estimator.fit(labelled.where(~F.col("held_out")))
    scored = model.transform(features)
    risk = vector_to_array("probability")[1]
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    auc = evaluator.evaluate(model.transform(labelled.where(F.col("held_out"))))
    scores = scored.select("source_table", "id", "account_id", risk.alias("failure_risk"), "held_out")
    return FailureModel(model, float(auc), scores)


def movement_anomaly_scores(
    ledger: DataFrame, threshold: float = 3.5, min_history: int = 10, accuracy: int = 10_000
) -> DataFrame:
    """Robust z-score of every ledger amount against its account's history.

    Amounts are long-tailed (cents to millions), so they are compared on a
    signed log scale, ``sign(a) * ln(1 + |a|)``. Per account one quantile
    sketch gives the median and the interquartile range; robust_z is the
    distance to the median in units of IQR / 1.349 (the normal-consistent
    spread), and a movement is an anomaly when robust_z exceeds ``threshold``.
    An account with fewer than ``min_history`` movements is compared with all
    movements of the bank instead. When an account's
    amounts barely vary (IQR 0), any amount off its median counts as
    infinitely far. The per-account statistics are stored before they are
    joined back, so that adaptive execution can split the busiest account's
    rows across tasks.
    """
    scale = F.signum("amount") * F.log1p(F.abs("amount"))
    rows = ledger.where(F.col("account_id").isNotNull()).select(
        "transaction_id", "account_id", F.col("amount").cast("double").alias("amount"), scale.alias("_x")
    )
    stats = rows.groupBy("account_id").agg(
        F.percentile_approx("_x", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.count(F.lit(1)).alias("history"),
    )
    overall = rows.agg(F.percentile_approx("_x", [0.25, 0.5, 0.75], accuracy)).first()[0] or [0.0, 0.0, 0.0]
    own = F.when(F.col("history") >= min_history, F.col("_q")).otherwise(F.array(*map(F.lit, overall)))
    scored = rows.join(stored(stats.select("account_id", own.alias("_q")), "anomalies"), "account_id")
    median = F.col("_q")[1]
    spread = (F.col("_q")[2] - F.col("_q")[0]) / F.lit(1.349)
    distance = F.abs(F.col("_x") - median)
    robust_z = (
        F.when(spread > 0, distance / spread).when(distance > 0, F.lit(float("inf"))).otherwise(F.lit(0.0))
    )
    typical = F.signum(median) * F.expm1(F.abs(median))
    return scored.select(
        "transaction_id",
        "account_id",
        "amount",
        typical.alias("account_median"),
        robust_z.alias("robust_z"),
        (robust_z > threshold).alias("is_anomaly"),
    )

"""A failure model for job runs, trained and scored with Spark ML.

Each run becomes one feature row (metric names trimmed and lower-cased,
repeated rows once, NULL/NaN treated as missing). Missing features are
imputed with the training mean and flagged by indicator columns, and a
logistic regression predicts the probability that the run failed (its
``success`` metric is 0). Runs whose id is a multiple of the hold-out modulus
are kept out of training and measure the model (area under ROC).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shroud.functions.text import normalize_name
from shroud.operators.alerts import valid_value

FAILURE_FEATURES = ["batch_ingestion_duration", "malformed_ratio", "null_email_ratio", "late_ratio"]
LABEL_METRIC = "success"
HOLDOUT_MODULUS = 5
#: Parts of the range of scores that are summed up side by side.
SCORE_PARTS = 1000


def run_features(metrics: DataFrame, features: Sequence[str] = FAILURE_FEATURES) -> DataFrame:
    """One row per run: feature values (NULL when missing) and the failure label."""
    rows = (
        metrics.select("run_id", normalize_name(F.col("metric")).alias("metric"), "value", "logged_at")
        .distinct()
        .withColumn("value", F.when(valid_value(F.col("value")), F.col("value")))
    )
    cols = [F.avg(F.when(F.col("metric") == f, F.col("value"))).alias(f) for f in features]
    label = F.avg(F.when(F.col("metric") == LABEL_METRIC, F.col("value")))
    return rows.groupBy("run_id").agg(*cols, label.alias("_success")).select(
        "run_id",
        *features,
        F.when(F.col("_success").isNotNull(), (F.col("_success") == 0).cast("double")).alias("failure"),
    )


@dataclass
class FailureModel:
    model: PipelineModel
    features: list[str]
    holdout_auc: float | None
    n_holdout: int


def _pipeline(features: Sequence[str]) -> Pipeline:
    filled = [f"{f}__filled" for f in features]
    missing = [f"{f}__missing" for f in features]
    return Pipeline(
        stages=[
            Imputer(inputCols=list(features), outputCols=filled, strategy="mean"),
            VectorAssembler(inputCols=filled + missing, outputCol="features", handleInvalid="keep"),
            LogisticRegression(featuresCol="features", labelCol="failure", regParam=0.01, maxIter=100),
        ]
    )


def _with_missing_flags(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumns({f"{f}__missing": F.col(f).isNull().cast("double") for f in features})


def train_failure_model(
    runs: DataFrame, features: Sequence[str] = FAILURE_FEATURES, holdout_modulus: int = HOLDOUT_MODULUS
) -> FailureModel | None:
    """Fit the model and measure it on the runs held out; None if no run to learn from has an outcome."""
    data = _with_missing_flags(runs, features)
    labeled = data.filter(F.col("failure").isNotNull())
    holdout = F.pmod(F.col("run_id"), F.lit(holdout_modulus)) == 0
    if labeled.filter(~holdout).isEmpty():
        return None
    model = _pipeline(features).fit(labeled.filter(~holdout))
    test = labeled.filter(holdout)
    counts = test.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("failure").alias("k")).first()
    fitted = FailureModel(model, list(features), None, int(counts["n"]))
    if counts["n"] > 0 and counts["k"] == 2:
        scored = test.select(failure_probability(fitted).alias("score"), "failure")
        fitted.holdout_auc = area_under_roc(scored, "score", "failure")
    return fitted


def failure_probability(fitted: FailureModel) -> Column:
    """The model's failure probability as a native expression.

    Logistic regression is ``sigmoid(b + w . x)`` over the imputed features and
    their missing flags; writing it out from the fitted intercept, weights and
    imputation means keeps scoring inside generated code (no UDF) and works in
    any session.
    """
    imputer, _, lr = fitted.model.stages
    means = imputer.surrogateDF.first().asDict()
    weights = lr.coefficients.toArray().tolist()
    k = len(fitted.features)
    linear = F.lit(float(lr.intercept))
    for i, f in enumerate(fitted.features):
        filled = F.coalesce(F.col(f), F.lit(float(means[f])))
        missing = F.col(f).isNull().cast("double")
        linear = linear + F.lit(weights[i]) * filled + F.lit(weights[k + i]) * missing
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-linear))


def area_under_roc(scored: DataFrame, score: str, label: str) -> float | None:
    """Exact area under the ROC curve: P(positive scores above negative), ties counting half.

    Rows are first reduced to one row per distinct score with its positive and
    negative counts. The negatives below a score are summed up within its part of the
    range of scores, then over the parts before it. Scores lie between 0 and 1.
    """
    per_score = scored.groupBy(score).agg(
        F.sum(F.col(label)).alias("pos"), F.sum(F.lit(1.0) - F.col(label)).alias("neg")
    ).withColumn("part", F.floor(F.col(score) * SCORE_PARTS))
    upto = (Window.unboundedPreceding, -1)
    parts = per_score.groupBy("part").agg(F.sum("neg").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(*upto)), F.lit(0.0)).alias("before"))
    within = F.coalesce(F.sum("neg").over(Window.partitionBy("part").orderBy(score).rowsBetween(*upto)), F.lit(0.0))
    below = F.col("before") + F.col("within")
    totals = per_score.withColumn("within", within).join(parts, "part").select(
        (F.col("pos") * (below + F.lit(0.5) * F.col("neg"))).alias("wins"), "pos", "neg"
    ).agg(F.sum("wins").alias("wins"), F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    if not totals["p"] or not totals["n"]:
        return None
    return float(totals["wins"] / (totals["p"] * totals["n"]))


def score_runs(fitted: FailureModel | None, runs: DataFrame) -> DataFrame:
    """p_failure for every run; NULL without a model."""
    probability = F.lit(None).cast("double") if fitted is None else failure_probability(fitted)
    return runs.select("run_id", probability.alias("p_failure"))

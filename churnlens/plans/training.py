"""Churn model: encoding, logistic-regression fit, evaluation and run record.

The fitted model is saved as an MLlib ``PipelineModel`` of two
``SQLTransformer`` stages: the first holds the fitted one-hot levels, the
second the coefficients, and computes the class-1 probability
1 / (1 + exp(-(w . x + b))).  Scoring is therefore plain JVM-side SQL with no
Python in the path, and the model is saved and loaded with MLlib persistence.

The fit minimises  1/2 ||w||^2 + sum of log-losses  over the training rows
(penalty C = 1, intercept not penalised, features unscaled) with the
distributed Newton solver of ``operators.logistic``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import metrics, sampling
from churnlens.operators.encoding import FeatureEncoder
from churnlens.operators.logistic import LogisticFit, fit_logistic
from churnlens.plans.features import WINDOW_DAYS
from churnlens.session import cut_lineage
from churnlens.sources.model_registry import STANDARD_VIEW, ModelRegistry, utc_now

CATEGORICAL = ("segment", "city")
LABEL = "churn_30d"
DEFAULT_THRESHOLD = 0.5
MODEL_NAME = "logreg"
PROBA = "churn_proba"


def fit_encoder(rows: DataFrame) -> FeatureEncoder:
    """Every column is an input but the customer's id, the anchor and the label."""
    numeric = [c for c in rows.columns if c not in (*CATEGORICAL, "customer_id", "anchor", LABEL)]
    return FeatureEncoder.fit(rows, CATEGORICAL, numeric)


def encode_features(mart: DataFrame, encoder: FeatureEncoder | None = None) -> DataFrame:
    """customer_id and the model input vector as array<double>."""
    encoder = encoder or fit_encoder(mart)
    return mart.select("customer_id", encoder.array_column().alias("features"))


def _double(value: float) -> str:
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def scoring_pipeline(encoder: FeatureEncoder, fit: LogisticFit, prefix: str = "_f_") -> PipelineModel:
    """The fitted encoder and classifier as a two-stage ``PipelineModel``."""
    terms = [_double(fit.intercept)]
    terms += [f"{_double(w)} * `{col}`" for w, col in zip(fit.coefficients.tolist(), encoder.input_columns(prefix))]
    margin = " + ".join(terms)
    score = f"SELECT *, 1.0D / (1.0D + exp(-({margin}))) AS `{PROBA}` FROM __THIS__"
    return PipelineModel(stages=[SQLTransformer(statement=encoder.sql_statement(prefix)),
                                 SQLTransformer(statement=score)])


def fit_churn_model(train: DataFrame, encoder: FeatureEncoder | None = None
                    ) -> tuple[PipelineModel, FeatureEncoder, LogisticFit]:
    """Fit encoder levels and the classifier on ``train`` (mart rows with label)."""
    encoder = encoder or fit_encoder(train)
    encoded = train.select(encoder.array_column().alias("features"), F.col(LABEL))
    fit = fit_logistic(encoded, "features", LABEL, c=1.0)
    return scoring_pipeline(encoder, fit), encoder, fit


def coefficient_table(spark: SparkSession, encoder: FeatureEncoder, fit: LogisticFit) -> DataFrame:
    """position, feature, coefficient; the intercept has position -1."""
    rows = [(-1, "intercept", float(fit.intercept))]
    rows += [(i, name, float(c)) for i, (name, c) in enumerate(zip(encoder.feature_names(),
                                                                     fit.coefficients.tolist()))]
    return spark.createDataFrame(rows, "position int, feature string, coefficient double")


def fit_boosted_trees(train: DataFrame) -> PipelineModel:
    """Gradient-boosted trees on the same inputs as the logistic regression."""
    encoder = fit_encoder(train)
    stages = [SQLTransformer(statement=encoder.sql_statement()), VectorAssembler(inputCols=encoder.input_columns(), outputCol="_features")]
    encoded = PipelineModel(stages=stages).transform(train).select("_features", F.col(LABEL).cast("double").alias(LABEL))
    trees = GBTClassifier(featuresCol="_features", labelCol=LABEL, maxIter=10, maxDepth=4, seed=42).fit(encoded)
    return PipelineModel(stages=[*stages, trees])


#: How each kind of model is fitted on a feature view's rows with their label.
CLASSIFIERS = {"logreg": lambda train: fit_churn_model(train)[0], "gbt": fit_boosted_trees}


def class1_probability(model: Transformer, rows: DataFrame) -> DataFrame:
    """``rows`` plus churn_proba, the model's class-1 probability.

    Any fitted MLlib model will do: one that gives ``churn_proba`` itself, one
    with a ``probability`` vector, or else one that only predicts a label,
    which then counts as a number.  Other columns that it adds are dropped;
    the label, if present, plays no part.
    """
    scored = model.transform(rows)
    if PROBA in scored.columns:
        proba = F.col(PROBA)
    elif "probability" in scored.columns:
        proba = vector_to_array("probability")[1]
    else:
        proba = F.col("prediction").cast("double")
    return scored.select(*rows.columns, proba.alias(PROBA))


def decide(proba_col: str, threshold: float):
    """1 exactly when the probability is at least the threshold (inclusive)."""
    return (F.col(proba_col) >= F.lit(float(threshold))).cast("int")


def apply_model(model: PipelineModel, mart: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """customer_id, churn_proba, churn_pred, churn_30d for every mart row."""
    scored = class1_probability(model, mart)
    return scored.select("customer_id", "churn_proba", decide("churn_proba", threshold).alias("churn_pred"), LABEL)


def evaluate(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> dict[str, float]:
    """roc_auc, pr_auc and precision/recall/F1 at ``threshold`` on scored rows."""
    pairs = scored.select("churn_proba", LABEL)
    ranked = metrics.ranking_metrics(pairs).first()
    prf = metrics.precision_recall_f1(pairs, threshold).first()
    return {
        "roc_auc": ranked["roc_auc"], "pr_auc": ranked["average_precision"],
        "precision_at_0_5": prf["precision"], "recall_at_0_5": prf["recall"], "f1_at_0_5": prf["f1"],
    }


def save_run(registry: ModelRegistry, experiment: str, model: PipelineModel, start: dt.datetime, scores: dict[str, float],
             kind: str = MODEL_NAME, feature_view: str = STANDARD_VIEW) -> str:
    """Save a fitted model, then record its run with the view that it needs; returns the run's id."""
    run_id = uuid.uuid4().hex
    path = registry.model_dir(experiment, run_id)
    model.write().save(path)
    params = {"model": kind, "feature_window_days": str(WINDOW_DAYS), "feature_view": feature_view}
    registry.record_run({
        "run_id": run_id, "experiment": experiment, "start_time": start, "end_time": utc_now(), "status": "FINISHED",
        "params": [{"key": k, "value": v} for k, v in params.items()],
        "metrics": [{"key": k, "value": float(v)} for k, v in scores.items()],
        "model_path": path,
    })
    return run_id


def train_churn_model(spark: SparkSession, mart: DataFrame, registry: ModelRegistry, experiment: str, *,
                      seed: int = 42, test_fraction: float = 0.2, feature_view: str = STANDARD_VIEW) -> DataFrame:
    """Split, fit on the training rows, evaluate on the test rows, save the
    pipeline and record the run.  Returns the run's summary row.
    ``feature_view`` names the view that ``mart`` holds, for scoring to build it again.

    The mart is materialised once (``cut_lineage``) because the split, the
    fit's iterations and the evaluation all read it.
    """
    start = utc_now()
    rows = cut_lineage(mart)
    split = cut_lineage(sampling.stratified_split(rows, LABEL, "customer_id", test_fraction=test_fraction,
                                                  seed=seed, min_class_rows=2))
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    n_train, n_test = train.count(), test.count()
    model, _, _ = fit_churn_model(train)
    scores = evaluate(class1_probability(model, test))
    run_id = save_run(registry, experiment, model, start, scores, feature_view=feature_view)
    return spark.createDataFrame(
        [(run_id, experiment, start, n_train, n_test, *[float(scores[k]) for k in
          ("roc_auc", "pr_auc", "precision_at_0_5", "recall_at_0_5", "f1_at_0_5")])],
        "run_id string, experiment string, start_time timestamp_ntz, n_train bigint, n_test bigint, "
        "roc_auc double, pr_auc double, precision_at_0_5 double, recall_at_0_5 double, f1_at_0_5 double")


def forecast_churn(spark: SparkSession, past: DataFrame, now: DataFrame, label: str, registry: ModelRegistry, experiment: str,
                   threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Train on ``past`` and the inactivity that followed it, then score ``now``.

    Both are feature marts with an ``anchor``; ``label`` is the column of
    ``past`` to foretell.
    """
    run = train_churn_model(spark, past.withColumnRenamed(label, LABEL), registry, experiment).first()
    model = PipelineModel.load(registry.model_dir(experiment, run["run_id"]))
    return class1_probability(model, now).select(
        "customer_id", F.col("anchor").alias("as_of"), PROBA, decide(PROBA, threshold).alias("churn_pred"), F.lit(run["run_id"]).alias("model_run_id"))

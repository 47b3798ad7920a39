"""Model jobs: splits, features, label index, AUC of a column, training runs,
scoring with a fresh or a saved model, and expected churners per spend band.

Training reads the managed usage table at version 1, the version the model has always
been pinned to, so later changes to the table do not move it.
"""

from __future__ import annotations

import uuid

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions.money import row_charge, spend_band
from churnlens.operators.auc import binned_auc, exact_auc
from churnlens.operators.calibration import calibrated
from churnlens.operators.churn_model import (
    ForestSetting,
    TrainingRun,
    churn_probability,
    customer_scores,
    feature_array,
    features_complete,
    keyed_side,
    load_model,
    log_run,
    log_runs,
    model_in_use,
    put_into_use,
    random_side,
    refresh_churn_forest,
    score,
    train_churn_forest,
    tune_churn_forest,
)
from churnlens.operators.drift import column_drift
from churnlens.operators.importance import REPEATS, feature_importance
from churnlens.operators.lift import lift_by_risk
from churnlens.operators.versioning import latest_version, table_at_version
from churnlens.schemas import CHURN_FEATURES, CHURN_LABEL, CUSTOMER_KEY
from churnlens.sources.sinks import compressed_write
from churnlens.sources.tables import read_usage, read_usage_changes, read_usage_versions
from churnlens.workspace import new_work_dir

log = logging.getLogger(__name__)

TRAINING_VERSION = 1
# The table, in a folder of models, that says which one batch scoring loads.
IN_USE = "in_use"
TUNED_SETTINGS = [ForestSetting(max_depth=depth, num_trees=trees) for depth in (5, 10) for trees in (10, 50)]


def _usage_at(spark: SparkSession, data_dir: str, n: int | None) -> DataFrame:
    changes, versions = read_usage_changes(spark, data_dir), read_usage_versions(spark, data_dir)
    return table_at_version(changes, versions, latest_version(versions) if n is None else n)


def run_training(
    spark: SparkSession, data_dir: str, keyed: bool = False, out_dir: str | None = None, **settings: object
) -> tuple[TrainingRun, str]:
    """Train on version 1, save the model and append the run to a runs table; returns the run and the runs path.

    `settings` are those of train_churn_forest: features, max_depth, num_trees, seed, experiment.
    """
    out = out_dir or new_work_dir(spark, "churn_training")
    usage = _usage_at(spark, data_dir, TRAINING_VERSION)
    run = train_churn_forest(usage, f"{out}/models/{uuid.uuid4().hex}", keyed=keyed, **settings)
    runs_path = f"{out}/runs"
    log_run(spark, runs_path, run.record)
    return run, runs_path


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate, record and save the churn forest with a random 70/30 split; returns the run record."""
    run, _ = run_training(spark, data_dir)
    return run.record_frame(spark)


def train_churn_model_keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the churn forest with a split by customer key; returns the run record."""
    run, _ = run_training(spark, data_dir, keyed=True)
    return run.record_frame(spark)


def tune_churn_model(
    spark: SparkSession, data_dir: str, settings: list[ForestSetting] = TUNED_SETTINGS, out_dir: str | None = None
) -> DataFrame:
    """Compare forest settings on customers held back from training; test and save a model of the best.

    Every setting and the saved model are appended to the runs table in out_dir. Returns one row per setting.
    """
    out = out_dir or new_work_dir(spark, "churn_tuning")
    tried, final = tune_churn_forest(_usage_at(spark, data_dir, TRAINING_VERSION), settings, f"{out}/models/{uuid.uuid4().hex}")
    log_runs(spark, f"{out}/runs", [*tried, final])
    rows = [
        (r["run_id"], r["max_depth"], r["num_trees"], r["features"], r["auc"], k == final["chosen"], final["auc"] if k == final["chosen"] else None)
        for k, r in enumerate(tried)
    ]
    return spark.createDataFrame(
        rows, "run_id string, max_depth int, num_trees int, features array<string>, validation_auc double, chosen boolean, test_auc double"
    )


def feature_importance_by_shuffling(spark: SparkSession, data_dir: str, repeats: int = REPEATS) -> DataFrame:
    """How much worse the forest ranks customers it has not seen when one feature's values are exchanged among them."""
    run, _ = run_training(spark, data_dir, keyed=True)
    return feature_importance(run.model, run.test, run.record["features"], CHURN_LABEL, repeats)


def refresh_churn_model(
    spark: SparkSession, data_dir: str, a: int = TRAINING_VERSION, b: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Retrain on version b of the usage table (default: the latest) and put the new model into use if it is better.

    The current model is that of version a. Both are judged on customers neither has seen, saved
    and appended to the runs table in out_dir. `score_with_saved_model` loads the better one when
    given `models_dir=out_dir`.
    """
    out = out_dir or new_work_dir(spark, "churn_refresh")
    b = latest_version(read_usage_versions(spark, data_dir)) if b is None else b
    current, new = refresh_churn_forest(_usage_at(spark, data_dir, a), _usage_at(spark, data_dir, b), f"{out}/models")
    log_runs(spark, f"{out}/runs", [current, new])
    better = new["auc"] is not None and (current["auc"] is None or new["auc"] > current["auc"])
    chosen = (new if better else current)["model_path"]
    if chosen is not None:
        put_into_use(spark, f"{out}/{IN_USE}", chosen)
    rows = [
        (name, version, r["train_rows"], r["test_rows"], r["auc"], used)
        for name, version, r, used in (("current", a, current, not better), ("new", b, new, better))
    ]
    return spark.createDataFrame(rows, "model string, trained_version long, train_rows long, test_rows long, auc double, in_use boolean")


def churn_model_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churners found in each tenth of the test customers' usage rows, by falling risk."""
    run, _ = run_training(spark, data_dir, keyed=True)
    scored = run.test.select(churn_probability().alias("risk"), (F.col(CHURN_LABEL) == 1).alias("churned"))
    return lift_by_risk(scored, "risk", "churned").withColumnsRenamed({"part": "tenth", "found": "churned_rows"})


def calibrated_churn_risk(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Every customer's churn risk as a share that campaign budgets can rely on, beside the model's raw score.

    Scores are written to out_path first, so that the forest is fitted and applied once.
    """
    path = out_path or new_work_dir(spark, "churn_scores")
    scores = customer_scores(_usage_at(spark, data_dir, TRAINING_VERSION))
    compressed_write(scores, path)
    scores = spark.read.schema(scores.schema).parquet(path)
    risks = calibrated(scores, scores.where("held_back"), "score", "churned")
    return risks.select(*CUSTOMER_KEY, "side", "churned", "score", "risk")


def log_training_run(spark: SparkSession, data_dir: str, run: dict | None = None, runs_path: str | None = None) -> DataFrame:
    """Record a training run in the runs table at runs_path and return the whole table.

    `run` gives experiment, run_id, max_depth, num_trees, features, seed, auc and model_path;
    without it a forest is trained first. The same run_id replaces its row.
    """
    if run is None:
        trained, own_path = run_training(spark, data_dir)
        run, runs_path = trained.record, runs_path or own_path
    return log_run(spark, runs_path or f"{new_work_dir(spark, 'churn_training')}/runs", run)


def save_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the churn pipeline; return its stages as read back from storage."""
    run, _ = run_training(spark, data_dir)
    path = run.record["model_path"]
    stages = load_model(path).stages
    rows = [(i, type(s).__name__, s.uid, path) for i, s in enumerate(stages)]
    return spark.createDataFrame(rows, "stage int, stage_class string, uid string, model_path string")


def forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each of the 13 features in a trained churn forest, in feature order (they sum to 1)."""
    run, _ = run_training(spark, data_dir)
    importances = run.model.stages[-1].featureImportances.toArray().tolist()
    rows = [(i, name, float(w)) for i, (name, w) in enumerate(zip(run.record["features"], importances))]
    return spark.createDataFrame(rows, "position int, feature string, importance double")


def score_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The held-out rows of a training run scored by its forest: probabilities and predicted label."""
    run, _ = run_training(spark, data_dir)
    p1 = churn_probability()
    p0 = F.lit(1.0) - p1
    return run.test.select(
        *CUSTOMER_KEY,
        CHURN_LABEL,
        F.array(p0, p1).alias("probability"),
        F.when(p1 > p0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None, models_dir: str | None = None
) -> DataFrame:
    """Score the latest version of the usage table with a model loaded from storage.

    The model is that at model_path, else the one in use in models_dir, else a new one.
    """
    if model_path is None and models_dir is not None:
        model_path = model_in_use(spark, f"{models_dir}/{IN_USE}")
    if model_path is None:
        run, _ = run_training(spark, data_dir)
        model_path = run.record["model_path"]
    model = load_model(model_path)
    current = _usage_at(spark, data_dir, None).where(features_complete())
    p = churn_probability()
    return score(model, current).select(
        *CUSTOMER_KEY,
        p.alias("probability"),
        F.when(p > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def predicted_churn_by_spend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected churners per spend band (sum of customers' mean churn probability) next to observed churners."""
    run, _ = run_training(spark, data_dir)
    usage = read_usage(spark, data_dir)
    cols = [*CUSTOMER_KEY, "total_day_charge", "total_eve_charge", "total_night_charge", CHURN_LABEL]
    scored = score(run.model, usage.where(features_complete())).select(*cols, churn_probability().alias("_p"))
    rest = usage.where(~features_complete()).select(*cols, F.lit(None).cast("double").alias("_p"))
    per_customer = scored.unionByName(rest).groupBy(*CUSTOMER_KEY).agg(
        F.sum(row_charge()).alias("total"),
        F.avg("_p").alias("risk"),
        F.max(F.when(F.col(CHURN_LABEL) == 1, 1).otherwise(0)).alias("churned"),
    )
    return (
        per_customer.where(F.col("risk").isNotNull())
        .groupBy(spend_band("total").alias("spend_band"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("risk").alias("expected_churners"),
            F.sum("churned").cast("long").alias("churned_customers"),
        )
    )


def churn_risk_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's churn risk from the trained forest, with spend and whether a row shows churn.

    risk is the mean P(churned = 1) over the customer's rows with all features present;
    customers without such rows get no risk. A list for retention campaigns.
    """
    run, _ = run_training(spark, data_dir)
    usage = read_usage(spark, data_dir)
    cols = [*CUSTOMER_KEY, "total_day_charge", "total_eve_charge", "total_night_charge", CHURN_LABEL]
    scored = score(run.model, usage.where(features_complete())).select(*cols, churn_probability().alias("_p"))
    rest = usage.where(~features_complete()).select(*cols, F.lit(None).cast("double").alias("_p"))
    per_customer = scored.unionByName(rest).groupBy(*CUSTOMER_KEY).agg(
        F.avg("_p").alias("risk"),
        F.count("_p").alias("scored_rows"),
        F.sum(row_charge()).alias("total"),
        F.max(F.when(F.col(CHURN_LABEL) == 1, True).otherwise(False)).alias("churned"),
    )
    return per_customer.select(
        *CUSTOMER_KEY,
        "risk",
        "scored_rows",
        F.col("total").cast("double").alias("total_charges"),
        spend_band("total").alias("spend_band"),
        "churned",
    )


def split_usage_keyed(spark: SparkSession, data_dir: str, seed: int = 42, share: float = 0.7) -> DataFrame:
    """Every customer's side, 'train' or 'test', from a hash of its key."""
    customers = read_usage(spark, data_dir).select(*CUSTOMER_KEY).distinct()
    return customers.withColumn("side", keyed_side(seed, share))


def split_usage_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of a random 70/30 split of the usage rows, seed 42.

    Each row is drawn on its own, repeated ones too. Which rows land where may depend on the layout.
    """
    return read_usage(spark, data_dir).select(random_side().alias("side")).groupBy("side").agg(F.count(F.lit(1)).alias("rows"))


def assemble_churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 features of each usage row with all of them present, as an ordered array.

    Rows with a missing feature are left out and their number is logged.
    """
    usage = read_usage(spark, data_dir)
    left_out = usage.where(~features_complete()).count()
    log.warning("assemble_churn_features: %d rows left out for a NULL or NaN feature", left_out)
    return usage.where(features_complete()).select(*CUSTOMER_KEY, CHURN_LABEL, feature_array().alias("features"))


def index_churn_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each churn label value with its row count and frequency rank (0.0 for the most frequent)."""
    counts = read_usage(spark, data_dir).where(F.col(CHURN_LABEL).isNotNull()).groupBy(CHURN_LABEL).agg(
        F.count(F.lit(1)).alias("rows")
    )
    order = Window.orderBy(F.col("rows").desc(), F.col(CHURN_LABEL).cast("string").asc())
    return counts.withColumn("label", (F.row_number().over(order) - 1).cast("double"))


def churn_auc_of_feature(spark: SparkSession, data_dir: str, column: str = "number_customer_service_calls") -> DataFrame:
    """Exact area under the ROC curve of one usage column as churn score, with the class sizes."""
    return exact_auc(read_usage(spark, data_dir), column, CHURN_LABEL)


def approx_auc_of_feature(spark: SparkSession, data_dir: str, column: str = "total_day_minutes", bins: int = 1000) -> DataFrame:
    """Area under the ROC curve of a usage column as churn score, from about `bins` score bins."""
    return binned_auc(read_usage(spark, data_dir), column, CHURN_LABEL, bins)



def churn_feature_drift(spark: SparkSession, data_dir: str, a: int = TRAINING_VERSION, b: int | None = None) -> DataFrame:
    """How far each model feature has moved from version a of the usage table to version b (default: the latest)."""
    drift = column_drift(_usage_at(spark, data_dir, a), _usage_at(spark, data_dir, b), CHURN_FEATURES)
    return drift.toDF("feature", "trained_rows", "current_rows", "trained_missing", "current_missing", "drift")

"""Model jobs: train, evaluate and persist the longevity, biological-age and mortality
models and the 2017-2018 baselines; compare model families; publish for serving."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import schema as S
from cohortlab.operators import learn as L
from cohortlab.operators import sampling as SM
from cohortlab.operators.cohort import classification_view
from cohortlab.plans.common import load_cohort, load_mortality_cohort
from cohortlab.session import dataset_dir, saved, shared_dir

SEED = 42
TEST_FRACTION = 0.2
FOLDS = 5
DRAWS = 30
BASELINE_DRAWS = 12


def models_root(spark: SparkSession, base_dir: str) -> str:
    return f"{dataset_dir(spark, base_dir)}/models"


def _version() -> str:
    return datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def _parallelism(spark: SparkSession) -> int:
    return max(2, spark.sparkContext.defaultParallelism)


def stratified_with_folds(df: DataFrame, label: str, folds: int = FOLDS) -> DataFrame:
    """Stratified 80/20 split; training rows also get stratified folds."""
    sp = SM.stratified_split(df, label, S.KEY, TEST_FRACTION, SEED)
    train = SM.kfold_assign(sp.filter(F.col("split") == "train"), label, S.KEY, folds, SEED)
    test = sp.filter(F.col("split") == "test").withColumn("fold", F.lit(None).cast("int"))
    return train.unionByName(test)


def random_with_folds(df: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Hash 80/20 split; training rows also get (unstratified) folds."""
    sp = SM.hash_split(df, S.KEY, TEST_FRACTION, SEED)
    train = SM.kfold_assign(sp.filter(F.col("split") == "train"), None, S.KEY, folds, SEED)
    test = sp.filter(F.col("split") == "test").withColumn("fold", F.lit(None).cast("int"))
    return train.unionByName(test)


def _positive_weight(df: DataFrame, label: str) -> float:
    row = SM.class_ratio(df.filter(F.col("split") == "train"), label).first()
    return float(row["ratio"])


def _report(title: str, trained: L.TrainedModel, lines: list[tuple[str, float | None]]) -> list[str]:
    out = [title, "=" * 60, f"Rows train/test: {trained.rows_train} / {trained.rows_test}", ""]
    for label, value in lines:
        out.append(f"{label}: {'n/a' if value is None else f'{value:.4f}'}")
    if trained.best_params:
        out += ["", f"Best params: {json.dumps(trained.best_params, sort_keys=True)}"]
    return out


def _persist(spark, base_dir: str, name: str, trained: L.TrainedModel, report: list[str], root: str | None) -> str:
    path = f"{root or models_root(spark, base_dir)}/{name}/{_version()}"
    L.save_artifact(trained, path, report)
    return path


def train_longevity_classifier(spark: SparkSession, base_dir: str, draws: int = DRAWS,
                               folds: int = FOLDS, root: str | None = None, space: dict | None = None) -> DataFrame:
    """Boosted-tree longevity classifier on the augmented classification view."""
    shared_dir(spark)  # iterative tree training checkpoints its lineage there
    root = root or models_root(spark, base_dir)
    df = stratified_with_folds(classification_view(load_cohort(spark, base_dir)), S.TARGET, folds).persist()
    try:
        task = L.Task(S.TARGET, S.NUMERIC, S.CATEGORICAL, "classification",
                      positive_weight=_positive_weight(df, S.TARGET))
        cands = L.draw_candidates(space or L.BOOSTING_SPACE, draws, SEED)
        trained = L.train_and_evaluate(
            df, task, lambda p: L.boosted_estimator("classification", p, weighted=True, seed=SEED),
            cands, "f1", folds, _parallelism(spark))
    finally:
        df.unpersist()
    m = trained.metrics
    rows = [("cv_best_f1", trained.cv_score), ("test_accuracy", m["accuracy"]), ("test_f1", m["f1"])]
    _persist(spark, base_dir, "longevity", trained,
             _report("CLASSIFICATION REPORT - longevity, augmented view", trained,
                     [("Best F1 (CV train)", trained.cv_score), ("Accuracy (test)", m["accuracy"]),
                      ("F1-score (test)", m["f1"])]), root)
    return L.metrics_frame(spark, "longevity", rows, trained.rows_train, trained.rows_test)


def train_bioage_regressor(spark: SparkSession, base_dir: str, draws: int = DRAWS,
                           folds: int = FOLDS, root: str | None = None, space: dict | None = None) -> DataFrame:
    """Boosted-tree biological-age regressor on the age-balanced regression view."""
    shared_dir(spark)  # iterative tree training checkpoints its lineage there
    root = root or models_root(spark, base_dir)
    view = SM.regression_view(load_cohort(spark, base_dir), S.BASE_CYCLE, 0.4, SEED)
    df = random_with_folds(view, folds).persist()
    try:
        task = L.Task(S.AGE, S.NUMERIC, S.CATEGORICAL, "regression")
        cands = L.draw_candidates(space or L.BOOSTING_SPACE, draws, SEED)
        trained = L.train_and_evaluate(df, task, lambda p: L.boosted_estimator("regression", p, seed=SEED),
                                       cands, "mae", folds, _parallelism(spark))
    finally:
        df.unpersist()
    m = trained.metrics
    rows = [("cv_best_mae", trained.cv_score), ("test_mae", m["mae"]), ("test_rmse", m["rmse"]),
            ("test_r2", m["r2"])]
    _persist(spark, base_dir, "bioage", trained,
             _report("REGRESSION REPORT - biological age, balanced view", trained,
                     [("Best MAE (CV train)", trained.cv_score), ("MAE (test)", m["mae"]),
                      ("RMSE (test)", m["rmse"]), ("R2 (test)", m["r2"])]), root)
    return L.metrics_frame(spark, "bioage", rows, trained.rows_train, trained.rows_test)


def train_mortality_classifier(spark: SparkSession, base_dir: str, draws: int = DRAWS,
                               folds: int = FOLDS, root: str | None = None, space: dict | None = None) -> DataFrame:
    """Ten-year mortality classifier on the eleven always-asked form features."""
    shared_dir(spark)  # iterative tree training checkpoints its lineage there
    root = root or models_root(spark, base_dir)
    cohort = load_mortality_cohort(spark, base_dir)
    df = stratified_with_folds(cohort, "murio_10y", folds).persist()
    try:
        task = L.Task("murio_10y", S.MORTALITY_NUMERIC, S.MORTALITY_CATEGORICAL, "classification")
        cands = L.draw_candidates(space or L.BOOSTING_SPACE, draws, SEED)
        trained = L.train_and_evaluate(df, task, lambda p: L.boosted_estimator("classification", p, seed=SEED),
                                       cands, "auc", folds, _parallelism(spark))
    finally:
        df.unpersist()
    m = trained.metrics
    rows = [("cv_best_auc", trained.cv_score)] + [(f"test_{k}", m[k]) for k in
                                                   ("accuracy", "precision", "recall", "f1", "auc",
                                                    "tn", "fp", "fn", "tp")]
    _persist(spark, base_dir, "mortality", trained,
             _report("MORTALITY REPORT - ten-year horizon, eleven form features", trained,
                     [("ROC-AUC (CV train)", trained.cv_score), ("ROC AUC (test)", m["auc"]),
                      ("Accuracy (test)", m["accuracy"]), ("Precision (test)", m["precision"]),
                      ("Recall (test)", m["recall"]), ("F1 (test)", m["f1"])]), root)
    return L.metrics_frame(spark, "mortality", rows, trained.rows_train, trained.rows_test)


def _baseline_input(spark, base_dir):
    from cohortlab.plans.survey import build_baseline_2017_input

    return build_baseline_2017_input(spark, base_dir)


def _baseline_numeric():
    return [c for c in S.BASELINE_PREDICTORS if c not in S.BASELINE_CATEGORICAL]


def train_baseline_logistic(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Class-balanced logistic regression of the 2017-2018 baseline study."""
    shared_dir(spark)  # iterative tree training checkpoints its lineage there
    root = root or models_root(spark, base_dir)
    df = SM.stratified_split(_baseline_input(spark, base_dir), S.TARGET, ["SEQN"], TEST_FRACTION, SEED).persist()
    try:
        counts = {int(r[S.TARGET]): int(r["n_class"]) for r in
                  SM.class_weights(df.filter(F.col("split") == "train"), S.TARGET).collect()}
        n = sum(counts.values())
        task = L.Task(S.TARGET, _baseline_numeric(), S.BASELINE_CATEGORICAL, "classification",
                      class_weights={c: n / (2.0 * k) for c, k in counts.items()})
        trained = L.train_and_evaluate(df, task, lambda _: L.logistic_estimator(n))
    finally:
        df.unpersist()
    m = trained.metrics
    rows = [(f"test_{k}", m[k]) for k in ("accuracy", "precision", "recall", "f1", "auc", "tn", "fp", "fn", "tp")]
    _persist(spark, base_dir, "baseline_logistic", trained,
             _report("LOGISTIC REGRESSION - 2017-2018 strict join", trained,
                     [(k, m[k]) for k in ("accuracy", "precision", "recall", "f1")] + [("roc_auc (test)", m["auc"])]),
             root)
    return L.metrics_frame(spark, "logistic", rows, trained.rows_train, trained.rows_test)


def train_baseline_boosted(spark: SparkSession, base_dir: str, draws: int = BASELINE_DRAWS,
                           folds: int = FOLDS, root: str | None = None, space: dict | None = None) -> DataFrame:
    """Boosted classifier and age regressor of the 2017-2018 baseline study."""
    shared_dir(spark)  # iterative tree training checkpoints its lineage there
    root = root or models_root(spark, base_dir)
    base = _baseline_input(spark, base_dir).withColumn("cycle", F.lit(S.BASELINE_CYCLE))
    numeric, categorical = _baseline_numeric(), S.BASELINE_CATEGORICAL
    cands = L.draw_candidates(space or L.BASELINE_BOOSTING_SPACE, draws, SEED)
    out = []
    df = stratified_with_folds(base, S.TARGET, folds).persist()
    try:
        task = L.Task(S.TARGET, numeric, categorical, "classification", positive_weight=_positive_weight(df, S.TARGET))
        clf = L.train_and_evaluate(df, task, lambda p: L.boosted_estimator("classification", p, True, SEED),
                                   cands, "f1", folds, _parallelism(spark))
    finally:
        df.unpersist()
    m = clf.metrics
    _persist(spark, base_dir, "baseline_classifier", clf,
             _report("BOOSTED CLASSIFIER - 2017-2018 baseline", clf,
                     [("Accuracy (test)", m["accuracy"]), ("F1 (test)", m["f1"]), ("ROC AUC (test)", m["auc"])]), root)
    out.append(L.metrics_frame(spark, "classifier", [("test_accuracy", m["accuracy"]), ("test_f1", m["f1"]),
                                                     ("test_auc", m["auc"])], clf.rows_train, clf.rows_test))
    df = random_with_folds(base, folds).persist()
    try:
        task = L.Task(S.AGE, numeric, categorical, "regression")
        reg = L.train_and_evaluate(df, task, lambda p: L.boosted_estimator("regression", p, seed=SEED),
                                   cands, "mae", folds, _parallelism(spark))
    finally:
        df.unpersist()
    m = reg.metrics
    _persist(spark, base_dir, "baseline_regressor", reg,
             _report("BOOSTED REGRESSOR - 2017-2018 baseline", reg,
                     [("MAE (test)", m["mae"]), ("RMSE (test)", m["rmse"]), ("R2 (test)", m["r2"])]), root)
    out.append(L.metrics_frame(spark, "regressor", [("test_mae", m["mae"]), ("test_rmse", m["rmse"]),
                                                    ("test_r2", m["r2"])], reg.rows_train, reg.rows_test))
    return out[0].unionByName(out[1])


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decision tree, random forest, boosted trees (and logistic) on the same splits."""
    cohort = saved(load_cohort(spark, base_dir), "cohort")
    clf_df = saved(SM.stratified_split(classification_view(cohort), S.TARGET, S.KEY, TEST_FRACTION, SEED), "split")
    reg_df = saved(SM.hash_split(SM.regression_view(cohort, S.BASE_CYCLE, 0.4, SEED), S.KEY, TEST_FRACTION, SEED), "split")
    ratio = _positive_weight(clf_df, S.TARGET)
    n_train = clf_df.filter(F.col("split") == "train").count()
    ctask = L.Task(S.TARGET, S.NUMERIC, S.CATEGORICAL, "classification", positive_weight=ratio)
    boost = {"n_estimators": 100, "max_depth": 3, "learning_rate": 0.1, "subsample": 1.0, "colsample": 1.0,
             "min_child_weight": 1}
    makers = {
        "decision_tree": lambda _: L.other_estimator("classification", "decision_tree", SEED, True),
        "random_forest": lambda _: L.other_estimator("classification", "random_forest", SEED, True),
        "boosted_trees": lambda _: L.boosted_estimator("classification", boost, True, SEED),
        "logistic": lambda _: L.logistic_estimator(n_train),
    }
    found = L.compare(clf_df, ctask, makers)
    rows = [("classification", name, f"test_{k}", m[k]) for name, m in found.items()
            for k in ("accuracy", "precision", "recall", "f1", "auc")]
    rtask = L.Task(S.AGE, S.NUMERIC, S.CATEGORICAL, "regression")
    rmakers = {
        "decision_tree": lambda _: L.other_estimator("regression", "decision_tree", SEED),
        "random_forest": lambda _: L.other_estimator("regression", "random_forest", SEED),
        "boosted_trees": lambda _: L.boosted_estimator("regression", boost, seed=SEED),
    }
    found = L.compare(reg_df, rtask, rmakers)
    rows += [("regression", name, f"test_{k}", m[k]) for name, m in found.items() for k in ("mae", "rmse", "r2")]
    return spark.createDataFrame([(t, n, k, None if v is None else float(v)) for t, n, k, v in rows],
                                 "task STRING, model STRING, metric STRING, value DOUBLE")

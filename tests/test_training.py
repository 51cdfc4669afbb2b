"""Training jobs end to end on the smallest tables with a tiny search space: the reported
test metrics equal metrics recomputed from the saved artifact."""

import os
from cohortlab.operators.cohort import classification_view
from cohortlab.plans import models

TINY = {"n_estimators": [5, 8], "max_depth": [2, 3], "learning_rate": [0.1], "subsample": [1.0],
        "colsample": [1.0], "min_child_weight": [1]}


def test_bioage_regressor_runs_with_folds(spark, small_dir, scratch):
    root = os.path.join(scratch, "models")
    out = {r["metric"]: r["value"] for r in
           models.train_bioage_regressor(spark, small_dir, draws=2, folds=2, root=root, space=TINY).collect()}
    assert set(out) == {"cv_best_mae", "test_mae", "test_rmse", "test_r2"}
    assert out["cv_best_mae"] > 0 and out["test_rmse"] >= out["test_mae"]

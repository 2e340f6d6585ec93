"""Models against closed forms and the properties every fitted model must have."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.plans import models

FEATURES = ("a", "b", "c")


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(7)
    n = 240
    x = rng.normal(size=(n, 3))
    y = 3.0 + x @ np.array([1.5, -2.0, 0.5]) + rng.normal(scale=0.3, size=n)
    w = rng.choice([0.2, 0.5, 1.0], size=n)
    split = np.where(np.arange(n) < 180, "train", "test")
    rows = [(float(x[i, 0]), float(x[i, 1]), float(x[i, 2]), float(y[i]), float(w[i]), str(split[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "a double, b double, c double, finish_position double, weight double, split string")
    return df, x, y, w, split


def test_weighted_least_squares_matches_closed_form(frame):
    df, x, y, w, split = frame
    train = models.assemble(df.where(F.col("split") == "train"), FEATURES)
    fitted = models.fit("linear_model", train, FEATURES)
    m = split == "train"
    design = np.column_stack([np.ones(m.sum()), x[m]])
    sw = np.sqrt(w[m])
    coef, *_ = np.linalg.lstsq(design * sw[:, None], y[m] * sw, rcond=None)
    assert np.allclose([fitted.intercept, *fitted.coefficients.toArray()], coef, rtol=1e-6, atol=1e-8)


def test_ridge_matches_closed_form(frame):
    df, x, y, _, _ = frame
    for alpha in (1.0, 10.0):
        b, w = models.fit_ridge(df, list(FEATURES), "finish_position", alpha)
        xc = x - x.mean(axis=0)
        yc = y - y.mean()
        expected = np.linalg.solve(xc.T @ xc + alpha * np.eye(3), xc.T @ yc)
        assert np.allclose(w, expected, rtol=1e-8)
        assert np.isclose(b, y.mean() - x.mean(axis=0) @ expected)


@pytest.mark.parametrize("name,params", [("random_forest", {"trees": 20}), ("boost_fast", {"rounds": 15})])
def test_trees_beat_a_constant(frame, name, params):
    df, _, y, _, split = frame
    rows = models.assemble(df, FEATURES)
    train = rows.where(F.col("split") == "train")
    fitted = models.fit(name, train, FEATURES, params=params)
    mae = fitted.transform(rows.where(F.col("split") == "test")).agg(models.abs_error_mean("prediction")).first()[0]
    constant = np.abs(y[split == "test"] - np.median(y[split == "train"])).mean()
    assert mae < constant


def test_test_labels_do_not_change_the_fit(frame):
    df, *_ = frame
    changed = df.withColumn(
        "finish_position", F.when(F.col("split") == "test", F.lit(99.0)).otherwise(F.col("finish_position"))
    )
    a = models.single_model(df, "linear_model", FEATURES).first()
    b = models.single_model(changed, "linear_model", FEATURES).first()
    assert a["train_mae"] == b["train_mae"] and a["n_test"] == b["n_test"]


def test_booster_learning_rate_is_halved_for_gradient_steps():
    est = models.estimator("boost_fast")
    assert est.getStepSize() == pytest.approx(0.1)
    assert est.getMaxIter() == 50 and est.getMaxDepth() == 2 and est.getSubsamplingRate() == pytest.approx(0.6)


def test_leaderboard_ranks_and_compares_to_baseline(spark):
    suite = spark.createDataFrame(
        [("grid_baseline", 3.0), ("linear_model", 2.4), ("boost_fast", 2.4), ("random_forest", 3.3)], "model string, mae double"
    )
    out = {r["model"]: r for r in models.model_leaderboard(suite).collect()}
    assert out["boost_fast"]["place"] == 1 and out["boost_fast"]["is_winner"]
    assert out["linear_model"]["place"] == 2 and not out["linear_model"]["is_winner"]
    assert out["grid_baseline"]["change_pct"] == 0.0
    assert out["random_forest"]["change_pct"] == pytest.approx(10.0)


def test_seasons_without_a_weight_are_left_out_of_fits(frame):
    df, *_ = frame
    unweighted = df.where(F.col("split") == "train").withColumns({"weight": F.lit(None).cast("double"), "finish_position": F.lit(500.0)})
    found, expected = (models.linear_model(rows, FEATURES).orderBy("term").collect() for rows in (df.unionByName(unweighted), df))
    assert [r.term for r in found] == [r.term for r in expected]
    assert np.allclose([r.coefficient for r in found], [r.coefficient for r in expected], rtol=1e-9)

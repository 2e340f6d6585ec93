"""Regression models of finish position on Spark ML, their presets and their reports.

Base learners are Spark ML estimators fitted on a persisted, assembled training frame whose
partition count follows its size. The forest and the boosters are presets of
`RandomForestRegressor` and `GBTRegressor`, grown by `paddock.plans.boosting`. A booster fits
each tree to the negative gradient of the squared error, which is twice the residual, so a
learning rate r (each tree's step as a share of the residual) is passed as `stepSize = r / 2`.
Reports are lazy DataFrames over the fitted models' predictions; only coefficients,
importances and per-round errors, all small, come back to the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock import RACE, ROW_KEY
from paddock.operators.features import BASE_FEATURES
from paddock.plans import boosting

LABEL = "finish_position"
SEED = 42
ROWS_PER_PARTITION = 200_000

# Settings of the base learners: trees, depth, learning rate and row subsample.
PRESETS: dict[str, dict[str, float]] = {
    "linear_model": {},
    "random_forest": {"trees": 100, "depth": 6, "min_leaf": 2},
    "boost_fast": {"rounds": 50, "depth": 2, "rate": 0.2, "subsample": 0.6},
    "boost_slow": {"rounds": 500, "depth": 3, "rate": 0.01, "subsample": 1.0},
    "boost_deep": {"rounds": 200, "depth": 4, "rate": 0.05, "subsample": 1.0},
}
BASE_MODELS = tuple(PRESETS)


def estimator(
    name: str,
    features_col: str = "features",
    label: str = LABEL,
    weight: str | None = "weight",
    prediction_col: str = "prediction",
    params: dict[str, float] | None = None,
):
    """A Spark ML estimator for one base learner, from its preset and optional overrides."""
    kind = "linear" if name == "linear_model" else "forest" if name == "random_forest" else "boost"
    p = {**PRESETS.get(name, {}), **(params or {})}
    common = {"featuresCol": features_col, "labelCol": label, "predictionCol": prediction_col}
    if weight:
        common["weightCol"] = weight
    if kind == "linear":
        return LinearRegression(solver="normal", regParam=0.0, elasticNetParam=0.0, fitIntercept=True, **common)
    if kind == "forest":
        return RandomForestRegressor(
            numTrees=int(p["trees"]),
            maxDepth=int(p["depth"]),
            minInstancesPerNode=int(p["min_leaf"]),
            featureSubsetStrategy="all",
            maxBins=128,
            seed=SEED,
            **common,
        )
    extra = {}
    if "colsample" in p:
        extra["featureSubsetStrategy"] = str(float(p["colsample"]))
    if "min_child" in p:
        extra["minInstancesPerNode"] = int(p["min_child"])
    return GBTRegressor(
        maxIter=int(p["rounds"]),
        maxDepth=int(p["depth"]),
        stepSize=float(p["rate"]) / 2.0,
        subsamplingRate=float(p.get("subsample", 1.0)),
        lossType="squared",
        maxBins=128,
        seed=SEED,
        **common,
        **extra,
    )


def assemble(df: DataFrame, feature_cols: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(feature_cols), outputCol=out, handleInvalid="error").transform(df)


def persisted(df: DataFrame) -> DataFrame:
    """Persist a fitting frame with a partition count that follows its size.

    Tree learners run a job per tree level; too many tiny partitions only add scheduling
    cost, while large frames keep one partition per ROWS_PER_PARTITION rows. Rows are placed and
    ordered by their key, because the samples that a seeded learner draws depend on both.
    """
    n = df.count()
    parts = max(1, math.ceil(n / ROWS_PER_PARTITION))
    key = [F.col(c) for c in ROW_KEY if c in df.columns]
    placed = df.repartition(parts, *key).sortWithinPartitions(*key) if key else df.repartition(parts)
    out = placed.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def fit(name: str, train: DataFrame, feature_cols: Sequence[str] = BASE_FEATURES, label: str = LABEL,
        weight: str | None = "weight", prediction_col: str = "prediction", params: dict | None = None):
    """Fit one base learner on rows that already carry an assembled `features` vector."""
    learner = estimator(name, label=label, weight=weight, prediction_col=prediction_col, params=params)
    return learner.fit(train) if isinstance(learner, LinearRegression) else boosting.fit(learner, train)


def fit_all(specs: Sequence[tuple], parallelism: int = 8) -> list:
    """Fit independent learners concurrently; each spec is the argument tuple of `fit`.

    Spark schedules the jobs of concurrent fits side by side, so small fits do not wait for
    each other (as CrossValidator's `parallelism` does for candidates).
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(specs)))) as pool:
        return list(pool.map(lambda spec: fit(*spec[0], **spec[1]), specs))


def abs_error_mean(pred: str | Column, label: str = LABEL) -> Column:
    p = F.col(pred) if isinstance(pred, str) else pred
    return F.avg(F.abs(p - F.col(label)))


def weighted(rows: DataFrame) -> DataFrame:
    """The rows that a learner is fitted on: those of seasons that have a weight."""
    return rows.where(F.col("weight").isNotNull())


def _frames(training: DataFrame, feature_cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    rows = assemble(training, feature_cols)
    train = persisted(weighted(rows.where(F.col("split") == "train")))
    test = rows.where(F.col("split") == "test")
    return train, test


def single_model(training: DataFrame, name: str, feature_cols: Sequence[str] = BASE_FEATURES) -> DataFrame:
    """Fit one learner on the training seasons and report row counts and unweighted MAEs."""
    train, test = _frames(training, feature_cols)
    model = fit(name, train, feature_cols)
    scored = model.transform(train.unionByName(test))
    is_train = F.col("split") == "train"
    return scored.agg(
        F.lit(name).alias("model"),
        F.count_if(is_train).alias("n_train"),
        F.count_if(~is_train).alias("n_test"),
        F.avg(F.when(is_train, F.abs(F.col("prediction") - F.col(LABEL)))).alias("train_mae"),
        F.avg(F.when(~is_train, F.abs(F.col("prediction") - F.col(LABEL)))).alias("test_mae"),
    )


def linear_model(training: DataFrame, feature_cols: Sequence[str] = BASE_FEATURES) -> DataFrame:
    """Weighted least squares: one row per term with its coefficient, and the holdout MAE."""
    train, test = _frames(training, feature_cols)
    model = fit("linear_model", train, feature_cols)
    spark = training.sparkSession
    terms = [("intercept", float(model.intercept))] + [
        (c, float(w)) for c, w in zip(feature_cols, model.coefficients.toArray())
    ]
    test_mae = F.lit(model.transform(test).agg(abs_error_mean("prediction")).first()[0]).cast("double")
    return spark.createDataFrame(terms, "term string, coefficient double").select(
        "term", "coefficient", test_mae.alias("test_mae")
    )


def suite_predictions(training: DataFrame, feature_cols: Sequence[str] = BASE_FEATURES) -> DataFrame:
    """The holdout rows with a column ``pred_<model>`` of every base learner fitted on the training seasons."""
    train, scored = _frames(training, feature_cols)
    fitted = fit_all([((name, train, feature_cols), {"prediction_col": f"pred_{name}"}) for name in BASE_MODELS])
    train.unpersist()
    for model in fitted:
        scored = model.transform(scored)
    return scored


def suite_errors(scored: DataFrame, *by: str) -> DataFrame:
    """``by, n, model, mae``: rows and errors of every base learner and of the grid position in each group."""
    maes = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        abs_error_mean(F.col("grid_position").cast("double")).alias("grid_baseline"),
        *[abs_error_mean(f"pred_{n}").alias(n) for n in BASE_MODELS],
    )
    return maes.unpivot([*by, "n"], ["grid_baseline", *BASE_MODELS], "model", "mae")


def model_suite(training: DataFrame, feature_cols: Sequence[str] = BASE_FEATURES) -> DataFrame:
    """Holdout MAE of every base learner fitted on the training seasons, beside the grid baseline."""
    return suite_errors(suite_predictions(training, feature_cols)).drop("n")


def model_leaderboard(suite: DataFrame) -> DataFrame:
    """Models by holdout MAE with the winner and the change against the grid baseline."""
    baseline = F.lit(suite.where(F.col("model") == "grid_baseline").agg(F.first("mae")).first()[0]).cast("double")
    # A handful of rows, one per model: numbering them in one partition is cheap.
    place = F.row_number().over(Window.orderBy("mae", "model"))
    ranked = suite.select("model", "mae", place.cast("int").alias("place"))
    return ranked.select(
        "model",
        "mae",
        "place",
        (F.col("place") == 1).alias("is_winner"),
        F.when(F.col("model") == "grid_baseline", F.lit(0.0))
        .otherwise(F.lit(100.0) * (F.col("mae") - baseline) / baseline)
        .alias("change_pct"),
    )


def feature_importance(training: DataFrame, feature_cols: Sequence[str] = BASE_FEATURES) -> DataFrame:
    """Importances of the random forest fitted on the training seasons, summing to one."""
    train, _ = _frames(training, feature_cols)
    model = fit("random_forest", train, feature_cols)
    train.unpersist()
    values = model.featureImportances.toArray()
    total = float(values.sum()) or 1.0
    rows = [(c, float(v) / total) for c, v in zip(feature_cols, values)]
    df = training.sparkSession.createDataFrame(rows, "feature string, importance double")
    ord_ = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature")))
    return df.select("feature", "importance", ord_.cast("int").alias("ord"))


def learning_curve(training: DataFrame, name: str = "boost_deep", feature_cols: Sequence[str] = BASE_FEATURES) -> DataFrame:
    """Training RMSE (unweighted) of a booster truncated to its first k rounds, k = 1..rounds.

    One fit serves every k: the booster's per-round evaluation scores each prefix of trees.
    """
    train, _ = _frames(training, feature_cols)
    model = fit(name, train, feature_cols)
    # The model reads the weight column it was fitted with; unit weights give the plain mean.
    errors = model.evaluateEachIteration(train.withColumn("weight", F.lit(1.0)), "squared")
    train.unpersist()
    rows = [(i + 1, float(math.sqrt(max(e, 0.0)))) for i, e in enumerate(errors)]
    return training.sparkSession.createDataFrame(rows, "round_no int, train_rmse double")


def fit_ridge(df: DataFrame, inputs: Sequence[str], label: str, alpha: float) -> tuple[float, np.ndarray]:
    """Ridge regression minimising sum((y - b - w.x)^2) + alpha * |w|^2, intercept unpenalised.

    The centred normal equations need only the means and population covariances of the inputs
    and label, which one Spark aggregate computes with map-side combining; the small
    (inputs x inputs) system is solved on the Spark driver.
    """
    k = len(inputs)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(label).alias("my")]
    aggs += [F.avg(c).alias(f"m{i}") for i, c in enumerate(inputs)]
    aggs += [F.covar_pop(inputs[i], inputs[j]).alias(f"c{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.covar_pop(inputs[i], label).alias(f"y{i}") for i in range(k)]
    row = df.agg(*aggs).first()
    n = row["n"]
    if not n:
        return float("nan"), np.full(k, np.nan)
    gram = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            gram[i, j] = gram[j, i] = n * (row[f"c{i}_{j}"] or 0.0)
    rhs = np.array([n * (row[f"y{i}"] or 0.0) for i in range(k)])
    w = np.linalg.solve(gram + alpha * np.eye(k), rhs)
    means = np.array([row[f"m{i}"] for i in range(k)])
    b = float(row["my"] - means @ w)
    return b, w


def linear_combination(intercept: float, weights: Sequence[float], inputs: Sequence[str]) -> Column:
    expr = F.lit(float(intercept))
    for w, c in zip(weights, inputs):
        expr = expr + F.lit(float(w)) * F.col(c)
    return expr


def ridge_meta(training: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Ridge on fixed base predictions (grid position and weighted form) in the validation season."""
    rows = training.where(F.col("stage") == "validation").select(
        F.col("grid_position").cast("double").alias("p1"),
        F.col("weighted_finish_form").alias("p2"),
        F.col(LABEL).cast("double").alias(LABEL),
    )
    b, w = fit_ridge(rows, ["p1", "p2"], LABEL, alpha)
    terms = [("intercept", b), ("p1", float(w[0])), ("p2", float(w[1]))]
    return training.sparkSession.createDataFrame(terms, "term string, coefficient double")


def predict_race(training: DataFrame, race_rows: DataFrame, name: str = "linear_model",
                 feature_cols: Sequence[str] = BASE_FEATURES) -> DataFrame:
    """Score one race's finishers with a learner fitted on the training seasons and rank them."""
    train, _ = _frames(training, feature_cols)
    model = fit(name, train, feature_cols, prediction_col="score")
    train.unpersist()
    scored = model.transform(assemble(race_rows, feature_cols))
    w = Window.partitionBy(*RACE).orderBy("score", "driver", "driver_id")
    return scored.select(
        *ROW_KEY, "driver", "team", "grid_position", LABEL, "score",
        F.row_number().over(w).alias("predicted_position"),
    )


def forecast_races(training: DataFrame, entries: DataFrame, name: str = "random_forest",
                   feature_cols: Sequence[str] = BASE_FEATURES) -> DataFrame:
    """Score entries of races that need no results yet with a learner fitted on the training seasons, and rank them."""
    train, _ = _frames(training, feature_cols)
    model = fit(name, train, feature_cols, prediction_col="score")
    train.unpersist()
    place = F.row_number().over(Window.partitionBy(*RACE).orderBy("score", "driver"))
    return model.transform(assemble(entries, feature_cols)).select(
        *RACE, "driver", "driver_id", "team", *feature_cols, "score", place.alias("predicted_position")
    )

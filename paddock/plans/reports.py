"""Reports on a feature table, and the holdout errors of every model in one table.

Rankings are made among finishers only: non-finishers are excluded before any model is fitted or any
prediction ranked, so ranked errors assume the finishers are known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators import evaluation, features, profile
from paddock.plans import models, stacking

NOTE = "Non-finishers were excluded before fitting and before ranking; ranked errors assume the finishers are known."


def _long(report: str, rows: DataFrame, *key: str) -> DataFrame:
    """A report as one row per row and column outside its key."""
    item = F.concat_ws("/", *[F.col(k).cast("string") for k in key]).alias("item")
    cells = [
        F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in rows.columns if c not in key
    ]
    return rows.select(F.lit(report).alias("report"), item, F.inline(F.array(*cells)))


def feature_reports(table: DataFrame, training: DataFrame) -> DataFrame:
    """``report, item, metric, value``: every report on a feature table and its training frame.

    ``item`` holds the key of the report's row, its parts joined by ``/``, and ``metric`` names the
    column that ``value`` is from.
    """
    ranked = evaluation.scored_test_rows(training)
    parts = [
        _long("null_audit", features.null_audit(table), "column_name"),
        _long("race_calendar", features.race_calendar(table), "series_id", "season", "round"),
        _long("finish_histogram", evaluation.finish_histogram(table), "bin"),
        _long("finish_density", profile.finish_density(table), "j"),
        _long("correlation_matrix", profile.correlation_matrix(table), "var_a", "var_b"),
        _long("target_correlation", profile.target_correlation(table), "feature"),
        _long("grid_finish_trend", profile.grid_finish_trend(table), "k"),
        _long("baseline_mae", evaluation.baseline_mae(training)),
        _long("error_stats", evaluation.error_stats(ranked)),
        _long("error_histogram", evaluation.error_histogram(ranked), "bin"),
        _long("race_mae", evaluation.race_mae(ranked), "series_id", "season", "round"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def train_report(training: DataFrame, twelve: DataFrame, tuned: dict[str, dict[str, float]]) -> DataFrame:
    """``model, mae, rows``: holdout MAE of the baselines, the single models and the three stacks.

    ``twelve`` holds the training rows with all twelve features, ``tuned`` the parameters found for the
    tuned stack. Both frames are read many times, so pass stored or checkpointed ones.
    """
    spark = training.sparkSession
    base = evaluation.baseline_mae(training).first()
    figures = [("grid_baseline", base["grid_mae"], base["n"]), ("form_baseline", base["form_mae"], base["n"])]
    figures.append(("linear", models.linear_model(training).first()["test_mae"], base["n"]))
    for name in ("random_forest", "boost_fast"):
        single = models.single_model(training, name).first()
        figures.append((name, single["test_mae"], single["n_test"]))
    test_stack = (F.col("model") == "stack") & (F.col("stage") == "test")
    n_twelve = twelve.where(F.col("split") == "test").count()
    figures.append(("stack", stacking.stack_holdout(training).where(test_stack).first()["mae"], base["n"]))
    figures.append(("stack_tuned", stacking.stack_tuned(twelve, tuned).where(test_stack).first()["mae"], n_twelve))
    delta = stacking.stack_delta_rank(twelve).agg(
        models.abs_error_mean("raw_finish"), models.abs_error_mean(F.col("predicted_position").cast("double"))
    ).first()
    figures += [("stack_delta_raw", delta[0], n_twelve), ("stack_delta_ranked", delta[1], n_twelve)]
    print(NOTE)
    return spark.createDataFrame(figures, "model string, mae double, rows bigint")

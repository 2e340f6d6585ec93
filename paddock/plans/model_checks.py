"""Where and when the base learners beat the grid: season by season, and by kind of race and driver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock import ROW_KEY
from paddock.operators import splits
from paddock.operators.features import BASE_FEATURES
from paddock.plans.models import BASE_MODELS, LABEL, abs_error_mean, assemble, fit_all, persisted, suite_errors, suite_predictions

#: Weights of the seasons before the one that is tested, the nearest first.
BEFORE = (1.0, 0.5, 0.2)
REPORT = "test_season int, model string, n_train long, n_test long, mae double"


def against_baseline(mae: str | Column, baseline: str | Column) -> Column:
    """By how many percent an error differs from the baseline's; null without one or if it is 0."""
    mae, baseline = (F.col(c) if isinstance(c, str) else c for c in (mae, baseline))
    return 100 * (F.try_divide(mae, baseline) - 1)


def season_backtest(features: DataFrame, seasons: Sequence[int] = (2023, 2024, 2025)) -> DataFrame:
    """Error of each learner in each test season, fitted on the three seasons before it, beside the grid baseline.

    All fits of all seasons run side by side. A season without rows to test, or to fit on, has null errors.
    """
    tests, specs, counts = [], [], []
    for season in seasons:
        weight = F.element_at(F.array(*map(F.lit, BEFORE)), season - F.col("season"))
        rows = splits.training_frame(features, test_season=season).where(F.col("season").between(season - len(BEFORE), season))
        rows = assemble(rows, BASE_FEATURES)
        before = rows.where(F.col("season") < season)
        train = persisted(before.withColumn("weight", weight))
        test = persisted(rows.where(F.col("season") == season))
        counts.append((train.count(), test.count()))
        tests.append(test)
        if all(counts[-1]):
            specs += [((name, train, BASE_FEATURES), {"prediction_col": f"pred_{name}"}) for name in BASE_MODELS]
    fitted = iter(fit_all(specs, parallelism=len(specs)) if specs else [])
    found = []
    for season, test, (n_train, n_test) in zip(seasons, tests, counts):
        errors = dict.fromkeys(["grid_baseline", *BASE_MODELS])
        if n_train and n_test:
            for _ in BASE_MODELS:
                test = next(fitted).transform(test)
            errors |= {r["model"]: r["mae"] for r in suite_errors(test).collect()}
        elif n_test:
            errors["grid_baseline"] = test.agg(abs_error_mean(F.col("grid_position").cast("double"))).first()[0]
        found += [(season, model, n_train, n_test, mae, errors["grid_baseline"]) for model, mae in errors.items()]
    table = features.sparkSession.createDataFrame(found, f"{REPORT}, baseline double")
    return table.withColumn("change_pct", against_baseline("mae", "baseline")).drop("baseline")


def model_blind_spots(training: DataFrame, features: DataFrame, cleaned: DataFrame, test_season: int = 2025) -> DataFrame:
    """Holdout error of each learner by the driver's experience, the weather and the circuit, beside the grid baseline.

    A rookie has no result before the test season. Every holdout row counts once in each dimension.
    """
    known = cleaned.where(F.col("season") < test_season).select("driver_id", F.lit(True).alias("known")).distinct()
    race = features.where(F.col("season") == test_season).select(*ROW_KEY, "is_wet_race", "circuit")
    rows = suite_predictions(training).join(race, list(ROW_KEY), "left").join(known, "driver_id", "left")
    wet = F.when(F.col("is_wet_race") == 1, "wet").when(F.col("is_wet_race") == 0, "dry").otherwise("unknown")
    segments = {
        "all": F.lit("all"),
        "experience": F.when(F.col("known"), "experienced").otherwise("rookie"),
        "weather": wet,
        "circuit": F.col("circuit"),
    }
    each = F.inline(F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("segment")) for name, value in segments.items()]))
    predictions = [f"pred_{name}" for name in BASE_MODELS]
    errors = suite_errors(rows.select(LABEL, "grid_position", *predictions, each), "dimension", "segment")
    baseline = errors.where(F.col("model") == "grid_baseline").select("dimension", "segment", F.col("mae").alias("baseline"))
    same = [F.col(f"e.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("dimension", "segment")]
    beside = errors.alias("e").join(baseline.alias("b"), same)
    return beside.select("e.model", "e.dimension", "e.segment", "n", "mae", against_baseline("mae", "baseline").alias("change_pct"))

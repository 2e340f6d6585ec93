"""Training rows, time-based splits, season weights and contiguous cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock import ROW_KEY
from paddock.functions.columns import season_weight
from paddock.operators.features import BASE_FEATURES, EXTRA_FEATURES
from paddock.operators.windows import global_row_number

LABEL = "finish_position"

TRAINING_COLUMNS = (*ROW_KEY, *BASE_FEATURES, LABEL, "split", "stage", "weight")


def training_frame(
    features: DataFrame,
    feature_cols: tuple[str, ...] = BASE_FEATURES,
    test_season: int = 2025,
    validation_season: int = 2024,
    carry: tuple[str, ...] = ("driver", "team"),
) -> DataFrame:
    """Finishers with a label and every feature present, tagged with split, stage and weight.

    split is 'train' before the test season and 'test' in it; stage is 'inner' up to the
    season before validation, 'validation' in it and 'test' in the test season; weight comes
    from the season table and is NULL for other seasons. `carry` columns (the driver's
    abbreviation and team, used to break ranking ties) ride along. Non-finishers are removed before any
    model sees the rows, so rankings built on these rows assume the finishers are known.
    """
    rows = features.where(F.col("dnf") == 0).dropna(subset=[*feature_cols, LABEL])
    season = F.col("season")
    split = F.when(season < test_season, "train").when(season == test_season, "test")
    stage = (
        F.when(season < validation_season, "inner")
        .when(season == validation_season, "validation")
        .when(season == test_season, "test")
    )
    return rows.select(
        *ROW_KEY,
        *feature_cols,
        LABEL,
        split.alias("split"),
        stage.alias("stage"),
        season_weight("season").alias("weight"),
        *carry,
    )


def twelve_feature_frame(training: DataFrame, extended: DataFrame) -> DataFrame:
    """Training rows joined to the extended features, keeping rows with all twelve present."""
    ext = extended.select(*ROW_KEY, *EXTRA_FEATURES)
    return training.join(ext, list(ROW_KEY), "inner").dropna(subset=list(EXTRA_FEATURES))


def contiguous_folds(training: DataFrame, k: int = 5) -> DataFrame:
    """Assign training rows to k contiguous folds in (season, round, series, driver) order.

    With n = k*q + r rows the first r folds hold q+1 rows. Rows are numbered over a range
    exchange, so neither the whole table nor one race of every series meets in one task.
    """
    rows = training.where(F.col("split") == "train").select(*ROW_KEY, "driver")
    order = [F.col(c) for c in ("season", "round", "series_id", "driver", "driver_id")]
    numbered = global_row_number(rows, order, "_i")
    q, r = divmod(numbered.count(), k)
    big = r * (q + 1)
    i = F.col("_i")
    fold = F.when(i <= big, F.ceil(i / (q + 1))).otherwise(r + F.ceil((i - big) / max(q, 1)))
    return numbered.select(*ROW_KEY, fold.cast("int").alias("fold"))

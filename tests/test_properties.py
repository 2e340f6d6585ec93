"""Laws of the feature table: no look-ahead in the strict form, and independence from row order."""

import os

from pyspark.sql import functions as F

from paddock.operators import features
from paddock.plans.inputs import RaceData

RACE_COLUMNS = {
    "grid_position", "finish_position", "points", "status", "dnf", "position_gain", "gap_to_pole",
    "is_wet_race", "air_temp",
}


def _as_dict(df, cols):
    return {tuple(r[c] for c in ("series_id", "season", "round", "driver_id")): tuple(r[c] for c in cols) for r in df.collect()}


def test_strict_features_ignore_later_results(spark, data_dir):
    d = RaceData(spark, os.path.join(data_dir, "sf0.001"))
    cleaned = d.cleaned.cache()
    race = cleaned.where(F.col("season") == 2024).select("series_id", "season", "round").distinct().orderBy("round").collect()[2]
    later = (F.col("season") > race["season"]) | ((F.col("season") == race["season"]) & (F.col("round") >= race["round"]))
    changed = cleaned.select(
        *[
            F.when(later, (21 - F.col(c)) if c in ("finish_position", "grid_position") else (F.lit(7.0) if c == "points" else F.col(c))).otherwise(F.col(c)).alias(c)
            if c in ("finish_position", "grid_position", "points")
            else F.col(c)
            for c in cleaned.columns
        ]
    )
    base = features.strict_feature_table(cleaned, d.qualifying, d.weather)
    alt = features.strict_feature_table(changed, d.qualifying, d.weather)
    cols = [c for c in base.columns if c not in RACE_COLUMNS and c not in ("series_id", "season", "round", "driver_id")]
    pick = (F.col("season") == race["season"]) & (F.col("round") == race["round"])
    a = _as_dict(base.where(pick), cols)
    b = _as_dict(alt.where(pick), cols)
    assert a and a == b


def test_features_do_not_depend_on_row_order(spark, data_dir):
    d = RaceData(spark, os.path.join(data_dir, "sf0.001"))
    cleaned = d.cleaned
    shuffled = cleaned.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    a = features.feature_table(cleaned, d.qualifying, d.weather)
    b = features.feature_table(shuffled, d.qualifying, d.weather)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_feature_plan_has_no_python_and_no_single_partition(spark, data_dir):
    d = RaceData(spark, os.path.join(data_dir, "sf0.001"))
    plan = d.features._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "SinglePartition" not in plan

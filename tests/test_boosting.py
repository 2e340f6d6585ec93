"""Block-wise boosters and forests against Spark ML's own, and what they ask of Spark."""

import numpy as np
import pytest

from paddock.plans import boosting, models


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 30, (600, 3)).astype(float)
    y = np.abs(x[:, 0] - 12) + 0.2 * x[:, 1] * (x[:, 2] > 9) + rng.normal(size=600)
    weight = rng.choice([0.2, 0.5, 1.0], 600)
    table = [tuple(map(float, r)) for r in np.column_stack([x, y, weight])]
    frame = spark.createDataFrame(table, "a double, b double, c double, finish_position double, weight double")
    return models.assemble(frame.repartition(3), ("a", "b", "c")).persist()


def _predictions(model, rows):
    return [r.prediction for r in model.transform(rows).select("prediction").collect()]


@pytest.mark.parametrize("params", [{}, {"min_child": 25}])
def test_trees_equal_those_of_spark(rows, params):
    settings = models.estimator("boost_deep", params={"rounds": 20, **params})
    own, theirs = boosting.fit(settings, rows), settings.fit(rows)
    assert np.allclose(_predictions(own, rows), _predictions(theirs, rows), rtol=1e-9)
    for loss in ("squared", "absolute"):
        assert np.allclose(own.evaluateEachIteration(rows, loss), theirs.evaluateEachIteration(rows, loss), rtol=1e-9)


def test_forest_without_draws_equals_that_of_spark(rows):
    settings = models.estimator("random_forest", params={"trees": 3, "depth": 7, "min_leaf": 4}).setBootstrap(False)
    own, theirs = boosting.fit(settings, rows), settings.fit(rows)
    assert np.allclose(_predictions(own, rows), _predictions(theirs, rows), rtol=1e-9)
    assert np.allclose(own.featureImportances.toArray(), theirs.featureImportances.toArray(), rtol=1e-9)


def test_forest_is_as_good_as_that_of_spark_and_grows_its_trees_together(spark, rows):
    spark.sparkContext.setJobGroup("forest", "")
    own = models.fit("random_forest", rows)
    per_tree_level = len(spark.sparkContext.statusTracker().getJobIdsForGroup("forest")) / (100 * 6)
    theirs = models.estimator("random_forest").fit(rows)
    errors = [m.transform(rows).agg(models.abs_error_mean("prediction")).first()[0] for m in (own, theirs)]
    assert errors[0] == pytest.approx(errors[1], rel=0.03)
    assert len({t.values.tobytes() for t in own.trees}) == 100, "every tree draws its own rows"
    assert per_tree_level < 0.2


def test_sampled_fits_repeat(rows):
    params = {"rounds": 10, "subsample": 0.6, "colsample": 0.5}
    first, second = (_predictions(models.fit("boost_fast", rows, params=params), rows) for _ in range(2))
    assert first == second and len(set(first)) > 10


def test_a_tree_level_is_one_job(spark, rows):
    def jobs(rounds):
        spark.sparkContext.setJobGroup(f"boost {rounds}", "")
        models.fit("boost_slow", rows, params={"rounds": rounds})
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"boost {rounds}"))

    assert jobs(12) - jobs(2) == 10 * models.PRESETS["boost_slow"]["depth"]


def _tasks_of_last_job(spark, group):
    tracker = spark.sparkContext.statusTracker()
    last = tracker.getJobInfo(max(tracker.getJobIdsForGroup(group)))
    return tracker.getStageInfo(max(last.stageIds)).numTasks


def test_tasks_follow_the_number_of_rows_not_of_partitions(spark, rows, monkeypatch):
    def fitted(group):
        spark.sparkContext.setJobGroup(group, "")
        model = models.fit("boost_fast", rows, params={"rounds": 6, "colsample": 0.5})
        return _tasks_of_last_job(spark, group), _predictions(model, rows)

    assert rows.rdd.getNumPartitions() == 3
    one_task, together = fitted("boost in one task")
    monkeypatch.setattr(boosting, "TASK_ROWS", 200)
    three_tasks, apart = fitted("boost in three tasks")
    assert (one_task, three_tasks) == (1, 3)
    assert np.allclose(together, apart, rtol=1e-9), "the rows that a tree draws don't depend on the tasks"

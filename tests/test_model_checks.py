"""Backtests, blind spots, non-finish risk and race reports against plain recomputation on small fits."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from paddock.operators.features import BASE_FEATURES
from paddock.plans import dnf_risk, jobs, model_checks, models
from paddock.plans.inputs import RaceData


@pytest.fixture(scope="module")
def data(spark, data_dir):
    return RaceData(spark, f"{data_dir}/sf0.001", reuse={"cleaned", "features", "strict_features", "training"})


@pytest.fixture(autouse=True)
def small_fits(monkeypatch):
    for name in models.PRESETS:
        few = {"trees": 3, "depth": 2} if name == "random_forest" else {"rounds": 2, "depth": 1} if name.startswith("boost") else {}
        monkeypatch.setitem(models.PRESETS, name, {**models.PRESETS[name], **few})


def test_season_backtest(data):
    found = {(r.test_season, r.model): r for r in model_checks.season_backtest(data.strict_features).collect()}
    assert len(found) == 18
    rows = data.strict_features.where("dnf = 0").dropna(subset=list(BASE_FEATURES)).toPandas()
    for season in (2023, 2024, 2025):
        test, train = rows[rows.season == season], rows[(rows.season < season) & (rows.season >= season - 3)]
        assert {(r.n_train, r.n_test) for (s, _), r in found.items() if s == season} == {(len(train), len(test))}
        x, y = (np.column_stack([np.ones(len(r)), r[list(BASE_FEATURES)]]).astype(float) for r in (train, test))
        w = np.sqrt((season - train.season).map({1: 1.0, 2: 0.5, 3: 0.2}).to_numpy())
        if len(test):
            base = np.abs(test.grid_position - test.finish_position).mean()
            assert found[season, "grid_baseline"].mae == pytest.approx(base) and found[season, "grid_baseline"].change_pct == 0
            if np.linalg.matrix_rank(x * w[:, None]) == x.shape[1]:
                solved = np.linalg.lstsq(x * w[:, None], train.finish_position * w, rcond=None)[0]
                mae = np.abs(y @ solved - test.finish_position).mean()
                assert found[season, "linear_model"].mae == pytest.approx(mae, rel=1e-6)
                assert found[season, "linear_model"].change_pct == pytest.approx(100 * (mae / base - 1), rel=1e-4)
    none = model_checks.season_backtest(data.strict_features.where("season = 2024"), (2024, 2025)).collect()
    assert {r.mae for r in none if r.test_season == 2025 or r.model != "grid_baseline"} == {None}


def test_blind_spots_add_up(data):
    found = model_checks.model_blind_spots(data.training, data.features, data.cleaned).toPandas()
    suite = {r.model: r.mae for r in models.model_suite(data.training).collect()}
    for (model, _), part in found.groupby(["model", "dimension"]):
        assert (part.n * part.mae).sum() / part.n.sum() == pytest.approx(suite[model])
    assert set(found.dimension) == {"all", "experience", "weather", "circuit"}
    known = {r.driver_id for r in data.cleaned.where("season < 2025").select("driver_id").distinct().collect()}
    rookies = sum(r.driver_id not in known for r in data.training.where("split = 'test'").collect())
    assert found[(found.model == "linear_model") & (found.segment == "rookie")].n.sum() == rookies


def test_risk_is_at_the_likelihoods_maximum(spark):
    # Made up: the more form, the more often a driver stops.
    rng = np.random.default_rng(4)
    n = 3000
    x = rng.normal(size=(n, len(BASE_FEATURES)))
    dnf = (rng.random(n) < 1 / (1 + np.exp(1 - x[:, 0] + 0.5 * x[:, 3]))).astype(int)
    season = rng.integers(2022, 2026, n)
    rows = [(1, int(season[i]), i, i, *map(float, x[i]), int(dnf[i])) for i in range(n)]
    names = ", ".join(f"{c} double" for c in BASE_FEATURES)
    frame = spark.createDataFrame(rows, f"series_id long, season int, round int, driver_id long, {names}, dnf int")
    found = {r.driver_id: r for r in dnf_risk.dnf_risk(frame).collect()}
    train, w = season < 2025, np.select([season == 2022, season == 2023], [0.2, 0.5], 1.0)
    design, beta = np.column_stack([np.ones(n), x]), np.zeros(x.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ beta))
        own = design[train]
        beta += np.linalg.solve((own * (w * p * (1 - p))[train, None]).T @ own, own.T @ (w * (dnf - p))[train])
    p = 1 / (1 + np.exp(-design @ beta))
    assert len(found) == (~train).sum()
    assert all(found[i].dnf_probability == pytest.approx(p[i], abs=1e-8) for i in np.flatnonzero(~train))
    assert found[int(np.flatnonzero(~train)[0])].base_rate == pytest.approx((w * dnf)[train].sum() / w[train].sum())
    same = dnf_risk.dnf_risk(frame.withColumn("dnf", F.lit(0))).agg(F.min("dnf_probability"), F.max("base_rate")).first()
    assert tuple(same) == (0.0, 0.0)
    assert dnf_risk.dnf_risk(frame.where("season = 2025")).where("dnf_probability is null and base_rate is null").count() == len(found)


def test_race_reports_cover_every_ranked_row(spark, data_dir, tmp_path):
    found = jobs.race_reports(spark, f"{data_dir}/sf0.001", str(tmp_path / "out")).collect()
    ranked = jobs.stack_delta_rank(spark, f"{data_dir}/sf0.001")
    assert sum(r.n for r in found) == ranked.count()
    assert all(sorted(r.predicted_order) == sorted(r.actual_order) for r in found)

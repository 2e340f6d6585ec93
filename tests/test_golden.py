"""Worked examples of the window features and the edge cases of each operator."""

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from paddock.functions.columns import clip
from paddock.operators import cleaning, features, profile, splits
from paddock.sources import landing

CLEAN_SCHEMA = (
    "series_id long, season int, round int, driver string, driver_id long, driver_number int, "
    "driver_name string, team string, grid_position int, finish_position int, points double, "
    "status string, event_name string, circuit string, dnf int"
)

# One series and one season of four drivers in two teams; AAA retires in round 2.
GOLDEN = [
    (1, "AAA", "X", 1, 1, 25.0, 0), (1, "BBB", "X", 3, 2, 18.0, 0), (1, "CCC", "Y", 2, 3, 15.0, 0), (1, "DDD", "Y", 4, 4, 12.0, 0),
    (2, "AAA", "X", 2, 4, 0.0, 1), (2, "BBB", "X", 1, 1, 25.0, 0), (2, "CCC", "Y", 4, 2, 18.0, 0), (2, "DDD", "Y", 3, 3, 15.0, 0),
    (3, "AAA", "X", 1, 2, 18.0, 0), (3, "BBB", "X", 2, 3, 15.0, 0), (3, "CCC", "Y", 3, 1, 25.0, 0), (3, "DDD", "Y", 4, 4, 12.0, 0),
]

N = None
# round, driver: W1 W2 W2s W3 W4 W5 W6 W7 W8 W9 W9s W10 W11
EXPECTED = {
    (1, "AAA"): (N, N, N, N, 0, 1, N, N, N, 0, 0, 3, N),
    (1, "BBB"): (N, 2.3333, N, N, 0, 1, N, N, N, 25, 0, 1, N),
    (1, "CCC"): (N, N, N, N, 0, 1, N, N, N, 0, 0, 3, N),
    (1, "DDD"): (N, 2, N, N, 0, 1, N, N, N, 15, 0, 2, N),
    (2, "AAA"): (1, 1, 1.5, 0, 25, 1, 1, 0, -1.5, 43, 43, 2, -0.5),
    (2, "BBB"): (2, 2.6667, 1.5, 0, 18, 2, 2, 1, -0.5, 43, 43, 2, 0.5),
    (2, "CCC"): (3, 3, 3.5, 0, 15, 3, 3, -1, 0.5, 27, 27, 4, -0.5),
    (2, "DDD"): (4, 2.3333, 3.5, 0, 12, 4, 4, 0, 1.5, 45, 27, 1, 0.5),
    (3, "AAA"): (2.5, 2.5, 2, 0.5, 25, 4, 2.8, -1, 0, 68, 68, 3, 0.5),
    (3, "BBB"): (1.5, 1.6667, 2, 0, 43, 1, 1.4, 0.5, -1, 86, 68, 1, -0.5),
    (3, "CCC"): (2.5, 2.5, 3, 0, 33, 2, 2.4, 0.5, 0, 60, 60, 4, -0.5),
    (3, "DDD"): (3.5, 2.6667, 3, 0, 27, 3, 3.4, 0, 1, 85, 60, 2, 0.5),
}


def golden_cleaned(spark):
    ids = {"AAA": 1, "BBB": 2, "CCC": 3, "DDD": 4}
    rows = [
        (1, 2024, r, d, ids[d], ids[d], d, t, g, f, p, "Retired" if dnf else "Finished", f"Race {r}", "Circuit", dnf)
        for r, d, t, g, f, p, dnf in GOLDEN
    ]
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def _close(actual, expected, tol=1e-4):
    if expected is None:
        return actual is None
    return actual is not None and abs(actual - expected) <= tol


def test_golden_windows(spark):
    cleaned = golden_cleaned(spark)
    empty_q = spark.createDataFrame([], "series_id long, season int, round int, driver string, best_lap_ms long, gap_to_pole double")
    empty_w = spark.createDataFrame([], "series_id long, season int, round int, is_wet_race int, air_temp double")
    ref = {(r["round"], r["driver"]): r for r in features.feature_table(cleaned, empty_q, empty_w).collect()}
    strict = {(r["round"], r["driver"]): r for r in features.strict_feature_table(cleaned, empty_q, empty_w).collect()}
    cols = (
        "driver_recent_form", "team_performance", None, "dnf_rate_last5", "driver_points_before_race",
        "driver_standings_pos", "weighted_finish_form", "avg_position_gain", "driver_vs_field",
        "team_points_before_race", None, "constructor_standings_pos", "teammate_delta",
    )
    for key, exp in EXPECTED.items():
        row = ref[key]
        for i, c in enumerate(cols):
            if c is not None:
                assert _close(row[c], exp[i]), (key, c, row[c], exp[i])
        assert _close(strict[key]["team_performance"], exp[2]), (key, "strict team_performance")
        assert _close(strict[key]["team_points_before_race"], exp[10]), (key, "strict team points")


def test_status_flags_and_non_starters(spark):
    raw = spark.createDataFrame(
        [
            Row(series_id=1, season=2024, round=1, driver_id=i, driver_number=i, abbreviation=f"D{i}",
                full_name="x", team_name="T", grid_position=float(i), position=float(i), points=0.0,
                status=s, q1=None, q2=None, q3=None, event_name="E", circuit_name="C")
            for i, s in enumerate(["Finished", "+5 Laps", "+6 Laps", None, "Did not start", "Finished "])
        ],
        "series_id long, season int, round int, driver_id long, driver_number int, abbreviation string, "
        "full_name string, team_name string, grid_position double, position double, points double, status string, "
        "q1 string, q2 string, q3 string, event_name string, circuit_name string",
    )
    out = {r["driver_id"]: r["dnf"] for r in cleaning.clean_results(raw).collect()}
    assert out == {0: 0, 1: 0, 2: 1, 3: 1, 5: 1}


def test_position_fill(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (0.0,), (7.0,), (7.9,)], "g double")
    from paddock.functions.columns import fill_position

    assert [r[0] for r in df.select(fill_position("g")).collect()] == [20, 20, 0, 7, 7]


def test_clip(spark):
    df = spark.createDataFrame([(0.4,), (7.5,), (23.0,), (None,)], "p double")
    assert [r[0] for r in df.select(clip("p")).collect()] == [1.0, 7.5, 20.0, None]


def test_best_lap_and_gap(spark):
    laps = spark.createDataFrame(
        [(9, 1, 2024, 1, "Q", "A", 1, 81250), (9, 1, 2024, 1, "Q", "A", 2, 80125), (9, 1, 2024, 1, "Q", "B", 1, 81250),
         (9, 1, 2024, 1, "Q", "B", 2, None), (9, 1, 2024, 1, "Q", "C", 1, None), (9, 1, 2024, 1, "SQ", "C", 2, 70000),
         (8, 1, 2024, 1, "Q", "C", 3, 60000)],
        "session_key long, series_id long, season int, round int, session_type string, driver string, lap_number int, lap_ms long",
    )
    loads = spark.createDataFrame([(9, "ok"), (8, "error")], "session_key long, outcome string")
    got = {r["driver"]: r["gap_to_pole"] for r in landing.collect_qualifying(laps, loads).collect()}
    assert got == {"A": 0.0, "B": 1.125, "C": None}


def test_points_before_and_standings(spark):
    rows = [(1, 2024, r, "AAA", 1, 1, "a", "X", 1, 1, p, "Finished", "E", "C", 0) for r, p in zip(range(1, 5), [10.0, None, 5.0, 1.0])]
    got = [r["driver_points_before_race"] for r in features.driver_standings(spark.createDataFrame(rows, CLEAN_SCHEMA)).orderBy("round").collect()]
    assert got == [0.0, 10.0, 0.0, 15.0]
    df = spark.createDataFrame([(1, 25.0), (2, 25.0), (3, 10.0)], "id int, p double")
    from paddock.operators.windows import group_rank_desc

    df = df.withColumn("series_id", F.lit(1)).withColumn("season", F.lit(1)).withColumn("round", F.lit(1))
    ranks = [r[0] for r in df.select(group_rank_desc("p", ("series_id", "season", "round"))).orderBy(F.col("id")).collect()]
    assert sorted(ranks) == [1, 1, 3]


def test_median_fill_and_zscore(spark):
    from paddock.operators.windows import group_median_fill, group_zscore

    df = spark.createDataFrame(
        [(1, 1, 1.0), (1, 2, 2.0), (1, 3, None), (2, 1, None), (2, 2, None)], "race int, i int, gap double"
    )
    got = [r[0] for r in df.select(group_median_fill("gap", ("race",))).orderBy(df.race, df.i).collect()]
    got = [r[0] for r in df.orderBy("race", "i").select(group_median_fill("gap", ("race",))).collect()]
    assert sorted(got[:3]) == [1.0, 1.5, 2.0] and got[3:] == [None, None]
    z = spark.createDataFrame(
        [(1, 1, 0.0), (1, 2, 1.0), (1, 3, 2.0), (1, 4, None), (2, 1, 3.0), (2, 2, 3.0), (2, 3, None), (3, 1, 4.0)],
        "race int, i int, gap double",
    )
    out = {(r["race"], r["i"]): r["z"] for r in z.select("race", "i", group_zscore("gap", ("race",)).alias("z")).collect()}
    assert out == {(1, 1): -1.0, (1, 2): 0.0, (1, 3): 1.0, (1, 4): None, (2, 1): 0.0, (2, 2): 0.0, (2, 3): 0.0, (3, 1): 0.0}


def test_pairwise_correlation(spark):
    df = spark.createDataFrame([(1.0, 1.0, 3.0), (2.0, 3.0, 3.0), (3.0, 2.0, 3.0), (9.0, None, 3.0)], "a double, b double, c double")
    out = {(r["var_a"], r["var_b"]): r["corr"] for r in profile.correlation_matrix(df, ("a", "b", "c")).collect()}
    assert math.isclose(out[("b", "a")], 0.5)
    assert out[("c", "a")] is None and out[("c", "b")] is None


def test_thirteen_rows_in_five_folds(spark):
    rows = [(1, 2022, r, i, f"D{i:02d}", "train") for r in (1, 2) for i in range(7) if not (r == 2 and i == 6)]
    df = spark.createDataFrame(rows, "series_id long, season int, round int, driver_id long, driver string, split string")
    folds = splits.contiguous_folds(df).groupBy("fold").count().orderBy("fold").collect()
    assert [r["count"] for r in folds] == [3, 3, 3, 2, 2]


def test_density_matches_direct_sum(spark):
    values = [1, 2, 2, 3, 7, 9, 9, 9]
    df = spark.createDataFrame([(v,) for v in values], "finish_position int")
    out = profile.finish_density(df).collect()
    n = len(values)
    mean = sum(values) / n
    sd = math.sqrt(sum((v - mean) ** 2 for v in values) / (n - 1))
    h = sd * n ** (-0.2)
    for r in out[::37]:
        x = 1 + r["j"] * 8 / 199
        dens = sum(math.exp(-((x - v) ** 2) / (2 * h * h)) for v in values) / (n * h * math.sqrt(2 * math.pi))
        assert math.isclose(r["density"], dens, rel_tol=1e-9)
        assert math.isclose(r["scaled_count"], dens * n * 8 / 20, rel_tol=1e-9)


@pytest.mark.parametrize("n", [1])
def test_density_undefined_for_single_value(spark, n):
    df = spark.createDataFrame([(3,)], "finish_position int")
    out = profile.finish_density(df).collect()
    assert len(out) == 200 and all(r["density"] is None for r in out)


def test_quarantine_expands_hot_copies_in_chunks(spark, monkeypatch):
    from paddock.sources import landing as landing_mod
    from paddock.sources.schemas import EVENT_SCHEDULE, RACE_RESULTS, SESSION_LOADS
    import datetime as dt

    monkeypatch.setattr(landing_mod, "COPY_CHUNK", 3)
    ts = dt.datetime(2024, 3, 1, 12, 0)
    # One result row landed eight times, plus one clean row (made-up rows for the test).
    row = (1, 1, 2024, 1, 7, 7, "AAA", "A Driver", 3, "Team", 2.0, 1.0, 25.0, "Finished", None, None, None, ts)
    other = (1, 1, 2024, 1, 8, 8, "BBB", "B Driver", 3, "Team", 1.0, 2.0, 18.0, "Finished", None, None, None, ts)
    results = spark.createDataFrame([row] * 8 + [other], RACE_RESULTS)
    schedule = spark.createDataFrame([(1, 1, "S", 2024, 1, "Race", "Place", 1, "conventional", ts, ts)], EVENT_SCHEDULE)
    loads = spark.createDataFrame([(1, 1, 1, 2024, 1, "R", 1, ts, ts, "ok", None)], SESSION_LOADS)
    out = landing_mod.validate_results(results, schedule, loads).collect()
    assert len(out) == 7 and {r["reason"] for r in out} == {"repeat"} and {r["driver_id"] for r in out} == {7}

"""Race-eve features equal those of races that were run, and never look at the race itself."""

import os

from pyspark.sql import functions as F

from paddock import RACE
from paddock.operators.race_eve import race_eve_features
from paddock.plans import jobs
from paddock.plans.inputs import RaceData

HISTORY = (
    "weighted_finish_form", "team_performance", "dnf_rate_last5", "driver_points_before_race", "avg_position_gain",
)
RESULTS = (
    "series_id long, season int, round int, driver string, driver_id long, team string, "
    "grid_position int, finish_position int, points double, dnf int"
)
LAPS = "series_id long, season int, round int, driver string, best_lap_ms long, gap_to_pole double"


def test_a_race_without_results_by_hand(spark):
    cleaned = spark.createDataFrame(
        [
            (1, 2024, 1, "AAA", 1, "T", 3, 1, 25.0, 0),
            (1, 2025, 1, "AAA", 1, "T", 1, 3, 15.0, 0),
            (1, 2025, 1, "BBB", 2, "T", 2, 20, None, 1),
        ],
        RESULTS,
    )
    laps = [(1, 2025, 2, "AAA", 80000, 1.0), (1, 2025, 2, "BBB", None, None), (1, 2025, 2, "NEW", 79000, 0.0)]
    got = {r.driver: r for r in race_eve_features(cleaned, spark.createDataFrame(laps, LAPS), 2025).collect()}
    assert set(got) == {"AAA", "BBB"}
    a, b = got["AAA"], got["BBB"]
    assert (a.driver_id, a.team, a.grid_position, a.gap_to_pole, a.driver_standings_pos) == (1, "T", 2, 1.0, 1)
    assert abs(a.weighted_finish_form - 2.2) < 1e-12
    assert (a.team_performance, a.dnf_rate_last5, a.driver_points_before_race, a.avg_position_gain) == (6.25, 0, 15, 0)
    assert (b.grid_position, b.gap_to_pole, b.driver_standings_pos, b.driver_points_before_race) == (3, 0.5, 2, 0)
    assert (b.weighted_finish_form, b.dnf_rate_last5, b.avg_position_gain) == (20, 1, -18)


def test_history_equals_the_feature_table_of_races_that_were_run(spark, data_dir):
    d = RaceData(spark, os.path.join(data_dir, "sf0.01"), reuse={"cleaned", "qualifying"})
    eve = race_eve_features(d.cleaned, d.qualifying, 2025)
    ran = d.strict_features.select(*RACE, "driver_id", "team", *[F.col(c).alias(f"ran_{c}") for c in HISTORY])
    both = eve.join(ran, [*RACE, "driver_id", "team"])
    wrong = [F.count_if(~(F.abs(F.col(c) - F.col(f"ran_{c}")) < 1e-9)).alias(c) for c in HISTORY]
    found = both.agg(F.count("*").alias("n"), *wrong).first()
    assert found.n > 100 and not any(found[c] for c in HISTORY)


def test_results_of_a_race_do_not_change_its_features(spark, data_dir):
    d = RaceData(spark, os.path.join(data_dir, "sf0.01"), reuse={"cleaned", "qualifying"})
    before = d.cleaned.where("season < 2025 or round < 5")
    full, eve = (
        race_eve_features(rows, d.qualifying, 2025).where("round = 5").collect() for rows in (d.cleaned, before)
    )
    assert full and sorted(full) == sorted(eve)


def test_forecast_ranks_every_entry_once(spark, data_dir):
    rows = jobs.forecast_races(spark, os.path.join(data_dir, "sf0.001"), model="linear_model").collect()
    races = {}
    for r in sorted(rows, key=lambda r: (r.score, r.driver)):
        races.setdefault((r.series_id, r.season, r.round), []).append(r.predicted_position)
    assert races and all(places == list(range(1, len(places) + 1)) for places in races.values())

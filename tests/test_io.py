"""Round trips of the CSV and Parquet sinks, and the session union."""

import os

from pyspark.sql import functions as F

from paddock.operators.features import chronological_head
from paddock.plans.inputs import RaceData
from paddock.sources.tables import read_csv, union_sessions, write_csv, write_table


def test_csv_round_trip_keeps_values_and_missing(spark, data_dir, tmp_path):
    cleaned = RaceData(spark, os.path.join(data_dir, "sf0.001")).cleaned
    path = str(tmp_path / "cleaned_csv")
    write_csv(cleaned, path)
    back = read_csv(spark, path, cleaned.schema)
    assert back.exceptAll(cleaned).count() == 0 and cleaned.exceptAll(back).count() == 0


def test_parquet_sink_partitions_by_season(spark, data_dir, tmp_path):
    cleaned = RaceData(spark, os.path.join(data_dir, "sf0.001")).cleaned
    path = str(tmp_path / "cleaned")
    write_table(cleaned, path)
    assert sorted(p for p in os.listdir(path) if p.startswith("season=")) == sorted(
        f"season={r[0]}" for r in cleaned.select("season").distinct().collect()
    )
    back = spark.read.parquet(path).select(*cleaned.columns)
    assert back.exceptAll(cleaned).count() == 0


def test_union_keeps_duplicates_and_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k int, v string")
    b = spark.createDataFrame([(2, 3.5)], "k int, w double")
    out = union_sessions([a, b]).orderBy("k").collect()
    assert [(r["k"], r["v"], r["w"]) for r in out] == [(1, "x", None), (1, "x", None), (2, None, 3.5)]


def test_chronological_head(spark, data_dir):
    features = RaceData(spark, os.path.join(data_dir, "sf0.001")).features
    head = chronological_head(features, 5).collect()
    order = features.orderBy("season", "round", "series_id", "driver", "driver_id").limit(5).collect()
    assert head == order and len(head) == 5


def test_approximate_median_fill_is_within_rank_tolerance(spark, data_dir):
    from paddock.operators.features import approx_gap_median_fill, attach_qualifying

    d = RaceData(spark, os.path.join(data_dir, "sf0.01"))
    approx = approx_gap_median_fill(d.cleaned, d.qualifying)
    joined = attach_qualifying(d.cleaned, d.qualifying).select("series_id", "season", "round", "driver_id", F.col("gap_to_pole").alias("raw"))
    rows = joined.join(approx, ["series_id", "season", "round", "driver_id"]).collect()
    by_race = {}
    for r in rows:
        by_race.setdefault((r["series_id"], r["season"], r["round"]), []).append(r)
    for race, rs in by_race.items():
        gaps = sorted(r["raw"] for r in rs if r["raw"] is not None)
        for r in rs:
            if r["raw"] is not None:
                assert r["gap_to_pole"] == r["raw"]
            elif not gaps:
                assert r["gap_to_pole"] is None
            else:
                n = len(gaps)
                tol = max(1, 0.01 * n)
                lo_rank = sum(g < r["gap_to_pole"] for g in gaps)
                hi_rank = sum(g <= r["gap_to_pole"] for g in gaps)
                median_rank = (n - 1) / 2
                assert lo_rank - tol <= median_rank + 0.5 and hi_rank + tol >= median_rank + 0.5, race


def test_stored_reports_ignore_later_landings(spark, data_dir, tmp_path):
    from paddock.plans import jobs, runs

    out = str(tmp_path / "tables")
    runs.build_features(spark, os.path.join(data_dir, "sf0.001"), out)
    expected = jobs.feature_store_read(spark, os.path.join(data_dir, "sf0.001"))
    # The landing folder is not there at all, so only the stored table can be read.
    found = jobs.feature_store_read(spark, str(tmp_path / "missing"), stored=out)
    key = ["report", "item", "metric"]
    assert found.select(key).distinct().count() == found.count()
    assert found.select(key).exceptAll(expected.select(key)).count() == 0
    assert found.where("report = 'race_mae'").exceptAll(expected).count() == 0

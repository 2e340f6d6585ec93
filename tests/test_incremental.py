"""Streaming and incremental landing reach the batch results whatever the arrival order or stops."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.operators.cleaning import clean_results
from paddock.plans import jobs
from paddock.sources import incremental, landing
from paddock.sources.tables import Tables
from paddock.streaming import qualifying as laps_stream
from paddock.streaming import results as results_stream
from paddock.streaming import weather as weather_stream


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_results_stream_in_any_order_with_restart(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, root)
    landed = str(tmp_path / "landed")
    # Exports arrive newest first, in three files, so corrections land before what they correct.
    rr = t.race_results.withColumn("_b", F.ntile(3).over(Window.orderBy(F.col("exported_at").desc(), "driver_id", "session_key")))
    for b in (1, 2, 3):
        rr.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("overwrite").parquet(f"{landed}/part{b}")
    table, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")
    src = str(tmp_path / "src")
    os.makedirs(src)
    for b in (1, 2, 3):
        files = [f for f in os.listdir(f"{landed}/part{b}") if f.endswith(".parquet")]
        os.link(f"{landed}/part{b}/{files[0]}", f"{src}/export{b}.parquet")
        results_stream.run_results_stream(spark, src, t.event_schedule, t.session_loads, table, checkpoint, max_files_per_trigger=1)
    expected = clean_results(landing.collect_results(t.race_results, t.event_schedule, t.session_loads))
    got = results_stream.read_cleaned(spark, table)
    assert _same(got, expected)
    # A restart with nothing new, and a repeated export file, change nothing.
    files = [f for f in os.listdir(f"{landed}/part2") if f.endswith(".parquet")]
    os.link(f"{landed}/part2/{files[0]}", f"{src}/export2_again.parquet")
    results_stream.run_results_stream(spark, src, t.event_schedule, t.session_loads, table, checkpoint)
    assert _same(results_stream.read_cleaned(spark, table), expected)


def test_weather_stream_counts_repeats_once(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, root)
    src = str(tmp_path / "samples")
    t.weather_samples.write.parquet(f"{src}/a")
    t.weather_samples.limit(200).write.parquet(f"{src}/b")
    flat = str(tmp_path / "flat")
    os.makedirs(flat)
    for part in ("a", "b"):
        for i, f in enumerate(sorted(x for x in os.listdir(f"{src}/{part}") if x.endswith(".parquet"))):
            os.link(f"{src}/{part}/{f}", f"{flat}/{part}{i}.parquet")
    table = str(tmp_path / "weather")
    weather_stream.run_weather_stream(spark, flat, t.session_loads, table, str(tmp_path / "ck"), max_files_per_trigger=1)
    expected = landing.collect_weather(t.weather_samples, t.session_loads)
    got = weather_stream.read_weather(spark, table)
    assert got.count() == expected.count()
    joined = got.join(expected.withColumnRenamed("air_temp", "t").withColumnRenamed("is_wet_race", "w"), ["series_id", "season", "round"])
    assert joined.where((F.col("w") != F.col("is_wet_race")) | (F.abs(F.col("t") - F.col("air_temp")) > 1e-9)).count() == 0


def test_late_laps_correct_only_what_follows(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, root)
    cleaned = clean_results(landing.collect_results(t.race_results, t.event_schedule, t.session_loads)).persist()
    src, table, checkpoint = (str(tmp_path / name) for name in ("laps", "stored", "ck"))
    late = (F.col("lap_number") % 5 == 0) & (F.col("driver_number") % 2 == 0)

    def arrive(laps):
        laps.coalesce(1).write.mode("append").parquet(src)
        laps_stream.run_laps_stream(spark, src, t.session_loads, table, checkpoint)
        found = laps_stream.read_estimates(spark, table, cleaned).collect()
        return {(r.session_key, r.driver, r.lap_number): r for r in found}

    before = arrive(t.session_laps.where(~late))
    after = arrive(t.session_laps.where(late))
    first_late = {}
    for key in after.keys() - before.keys():
        first_late[key[0]] = min(after[key].ended_at, first_late.get(key[0], after[key].ended_at))
    untouched = {k: r for k, r in before.items() if k[0] not in first_late or r.ended_at < first_late[k[0]]}
    assert untouched and all(after[k] == r for k, r in untouched.items())
    assert any(after[k] != r for k, r in before.items())
    # Laps that land a second time change nothing.
    assert arrive(t.session_laps.where(late)) == after
    expected = jobs.live_race_estimates(spark, root).collect()
    assert after == {(r.session_key, r.driver, r.lap_number): r for r in expected}


def test_tasks_of_lap_estimates_follow_the_number_of_laps(spark, data_dir, tmp_path, monkeypatch):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    cleaned = clean_results(landing.collect_results(t.race_results, t.event_schedule, t.session_loads))
    path = str(tmp_path / "laps")
    timed = t.session_laps.where("session_type = 'Q' and lap_ms is not null")
    timed.select(*laps_stream.STORED_LAPS.fieldNames()).write.parquet(path)
    together = laps_stream.read_estimates(spark, path, cleaned)
    monkeypatch.setattr(laps_stream, "LAPS_PER_TASK", timed.count() // 20)
    apart = laps_stream.read_estimates(spark, path, cleaned)
    assert apart.rdd.getNumPartitions() >= 20
    assert sorted(together.collect(), key=str) == sorted(apart.collect(), key=str)


def _landed_alike(job, t):
    assert _same(job.read("results"), landing.collect_results(t.race_results, t.event_schedule, t.session_loads))
    assert _same(job.read("qualifying"), landing.collect_qualifying(t.session_laps, t.session_loads))
    weather = [
        {tuple(r) for r in df.select("series_id", "season", "round", "is_wet_race", F.round("air_temp", 9)).collect()}
        for df in (job.read("weather"), landing.collect_weather(t.weather_samples, t.session_loads))
    ]
    assert weather[0] == weather[1]


def test_resumable_collection_survives_stops(spark, data_dir, tmp_path):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    job = incremental.ResumableCollection(spark, t, str(tmp_path / "state"), slices=3)
    # A stop after writing a slice but before logging it leaves rows that nobody sees.
    job._write(job.pending().where("slice = 0").select("session_key"), "stopped")
    assert job.read("results").isEmpty()
    while job.run(most_slices=1):
        pass
    _landed_alike(job, t)
    assert job.run() == 0


def test_races_held_by_several_sessions_land_once(spark, data_dir, tmp_path):
    """Made-up exports: every session a second time under a new key, its results a day later and better by a point."""
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    twice = Tables(spark, os.path.join(data_dir, "sf0.001"))
    for name in ("race_results", "session_laps", "weather_samples", "session_loads"):
        rows = getattr(t, name)
        again = rows.withColumn("session_key", F.col("session_key") + 10**9)
        if name == "race_results":
            again = again.withColumns({"exported_at": F.col("exported_at") + F.expr("interval 1 day"), "points": F.col("points") + 1})
        twice.__dict__[name] = rows.unionByName(again)
    job = incremental.ResumableCollection(spark, twice, str(tmp_path / "state"))
    assert job.run() == 4
    _landed_alike(job, twice)
    assert job.read("results").count() == landing.collect_results(t.race_results, t.event_schedule, t.session_loads).count()


def test_empty_landing_tables(spark, data_dir, tmp_path):
    root = str(tmp_path / "empty")
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    for name in ("race_results", "event_schedule", "session_loads", "session_laps", "weather_samples"):
        getattr(t, name).limit(0).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    for job in (jobs.upsert_results, jobs.resume_collection, jobs.stream_results_ingest, jobs.live_standings_stream, jobs.stream_weather_rollup,
                jobs.live_race_estimates, jobs.refresh_features):
        assert job(spark, root).count() == 0


def test_upsert_is_idempotent(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, root)
    path = str(tmp_path / "raw")
    got = incremental.upsert_results(spark, t, path, batches=3)
    incremental.merge_exports(path, incremental.export_batches(t.race_results, 3)[1], t.event_schedule, t.session_loads)
    expected = landing.collect_results(t.race_results, t.event_schedule, t.session_loads).drop("q1", "q2", "q3")
    assert _same(got, expected)


def test_sessions_that_load_later_still_land(spark, data_dir, tmp_path):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    state = str(tmp_path / "state")
    first = Tables(spark, os.path.join(data_dir, "sf0.001"))
    first.__dict__["session_loads"] = t.session_loads.where("session_type <> 'R'")
    incremental.ResumableCollection(spark, first, state).run()
    job = incremental.ResumableCollection(spark, t, state)
    assert job.read("results").count() == 0
    job.run()
    assert _same(job.read("results"), landing.collect_results(t.race_results, t.event_schedule, t.session_loads))
    assert _same(job.read("qualifying"), landing.collect_qualifying(t.session_laps, t.session_loads))


def test_global_numbers_are_gapless_with_carried_columns(spark):
    from paddock.operators.windows import global_row_number

    rows = spark.range(400_000).select((F.xxhash64("id") % 100_000).alias("a"), "id", F.hash("id").alias("carried"))
    found = global_row_number(rows, [F.col("a"), F.col("id")], "n").agg(F.countDistinct("n"), F.min("n"), F.max("n"))
    assert tuple(found.first()) == (400_000, 1, 400_000)

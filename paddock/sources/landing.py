"""Landing jobs: turn raw session exports into one clean row per entity.

A session is usable only if one of its load attempts succeeded; rows of any other session are
dropped whole before anything else looks at them. Every job here reduces its input with a
grouped aggregate (partial aggregation on the map side, so repeated exports and repeated laps
collapse before the shuffle) rather than with a window that would put a whole group in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock import RACE
from paddock.functions.columns import nan_to_null

# Largest number of identical quarantined rows that one task writes out for one distinct row.
COPY_CHUNK = 100_000

RESULT_COLUMNS = (
    "series_id",
    "season",
    "round",
    "driver_id",
    "driver_number",
    "abbreviation",
    "full_name",
    "team_name",
    "grid_position",
    "position",
    "points",
    "status",
    "q1",
    "q2",
    "q3",
    "event_name",
    "circuit_name",
)


def usable_sessions(session_loads: DataFrame) -> DataFrame:
    """Session keys with at least one load attempt whose outcome is exactly 'ok'."""
    return session_loads.where(F.col("outcome") == "ok").select("session_key").distinct()


def keep_usable(df: DataFrame, session_loads: DataFrame) -> DataFrame:
    """Rows whose session loaded successfully (a semi join on session_key)."""
    return df.join(usable_sessions(session_loads), "session_key", "left_semi")


def scheduled_rounds(event_schedule: DataFrame) -> DataFrame:
    """Race rounds of the schedule (round 0, pre-season testing, excluded) with their names.

    One row per race: if a round was published more than once, the latest publication wins.
    """
    latest = F.max(F.struct("published_at", "event_key", "event_name", "location")).alias("_s")
    return (
        event_schedule.where(F.col("round_number") >= 1)
        .groupBy("series_id", "season", F.col("round_number").alias("round"))
        .agg(latest)
        .select("series_id", "season", "round", "_s.event_name", F.col("_s.location").alias("circuit_name"))
    )


def latest_exports(results: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row per key: the export with the latest exported_at.

    A grouped max over a struct led by (exported_at, session_key) picks the newest export.
    Exact repeats are equal structs, so they collapse; the aggregate is partial on the map
    side, so a key repeated many times never reaches one task whole.
    """
    others = [c for c in results.columns if c not in key and c not in ("exported_at", "session_key")]
    packed = F.max(F.struct("exported_at", "session_key", *others)).alias("_latest")
    return results.groupBy(*key).agg(packed).select(*key, "_latest.*")


def collect_results(race_results: DataFrame, event_schedule: DataFrame, session_loads: DataFrame) -> DataFrame:
    """Raw results table: one row per (series, season, round, driver) from usable sessions.

    Keeps the latest export of each driver-race, stamps the schedule's event name and
    location, and turns NaN positions and points into NULL.
    """
    needed = [c for c in RESULT_COLUMNS if c not in ("event_name", "circuit_name")]
    usable = keep_usable(race_results.select("session_key", "exported_at", *needed), session_loads)
    latest = latest_exports(usable, ("series_id", "season", "round", "driver_id"))
    named = latest.join(scheduled_rounds(event_schedule), list(RACE), "inner")
    return named.select(
        "series_id",
        "season",
        "round",
        "driver_id",
        "driver_number",
        "abbreviation",
        "full_name",
        "team_name",
        nan_to_null("grid_position").alias("grid_position"),
        nan_to_null("position").alias("position"),
        nan_to_null("points").alias("points"),
        "status",
        "q1",
        "q2",
        "q3",
        "event_name",
        "circuit_name",
    )


def collect_qualifying(session_laps: DataFrame, session_loads: DataFrame, session_type: str = "Q") -> DataFrame:
    """Best qualifying lap per race and driver, and its gap to the session's best, in seconds.

    Deleted laps count; a driver without a timed lap keeps a row with NULL best lap and gap.
    Laps are reduced to one row per driver before the shuffle (partial min), and the pole
    time is a window over the race's drivers only.
    """
    laps = keep_usable(
        session_laps.where(F.col("session_type") == session_type).select(
            "session_key", *RACE, "driver", "lap_ms"
        ),
        session_loads,
    )
    best = laps.groupBy(*RACE, "driver").agg(F.min("lap_ms").alias("best_lap_ms"))
    pole = F.min("best_lap_ms").over(_race_window())
    return best.select(
        *RACE,
        "driver",
        "best_lap_ms",
        ((F.col("best_lap_ms") - pole) / F.lit(1000.0)).alias("gap_to_pole"),
    )


def _race_window():
    from pyspark.sql import Window

    return Window.partitionBy(*RACE)


def collect_weather(weather_samples: DataFrame, session_loads: DataFrame) -> DataFrame:
    """Per race: 1 if any usable sample recorded rain, else 0; mean air temperature.

    Repeated samples (same session and timestamp) count once; NULL and NaN temperatures are
    skipped. De-duplication is a grouped aggregate that combines copies on the map side, so a
    session landed many times never reaches one task whole; the race aggregate then runs on
    distinct samples.
    """
    samples = keep_usable(
        weather_samples.select("session_key", *RACE, "sample_ts", "rainfall", "air_temp"),
        session_loads,
    )
    return race_weather(samples.dropDuplicates(["session_key", "sample_ts"]))


def race_weather(samples: DataFrame) -> DataFrame:
    """Per race of distinct usable samples: whether any recorded rain, and the mean air temperature."""
    return samples.groupBy(*RACE).agg(
        F.max(F.when(F.col("rainfall"), 1).otherwise(0)).alias("is_wet_race"),
        F.avg(nan_to_null("air_temp")).alias("air_temp"),
    )


def rejected_sessions(
    session_loads: DataFrame,
    race_results: DataFrame,
    session_laps: DataFrame,
    weather_samples: DataFrame,
) -> DataFrame:
    """Sessions with load attempts but no successful one, with the rows each table holds for them."""
    attempts = session_loads.groupBy("session_key").agg(
        F.max((F.col("outcome") == "ok").cast("int")).alias("_ok"),
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("attempt", "load_id", "series_id", "season", "round", "session_type", "outcome")).alias("_last"),
    )
    rejected = attempts.where(F.col("_ok") == 0).select(
        "session_key",
        F.col("_last.series_id").alias("series_id"),
        F.col("_last.season").alias("season"),
        F.col("_last.round").alias("round"),
        F.col("_last.session_type").alias("session_type"),
        "attempts",
        F.col("_last.outcome").alias("last_outcome"),
    )
    keys = rejected.select("session_key")

    def rows_of(df: DataFrame, name: str) -> DataFrame:
        return (
            df.select("session_key")
            .join(keys, "session_key", "left_semi")
            .groupBy("session_key")
            .agg(F.count(F.lit(1)).alias(name))
        )

    out = rejected
    for df, name in ((race_results, "result_rows"), (session_laps, "lap_rows"), (weather_samples, "sample_rows")):
        out = out.join(rows_of(df, name), "session_key", "left")
    return out.select(
        "session_key",
        "series_id",
        "season",
        "round",
        "session_type",
        "attempts",
        "last_outcome",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("result_rows", "lap_rows", "sample_rows")],
    )


def validate_results(race_results: DataFrame, event_schedule: DataFrame, session_loads: DataFrame) -> DataFrame:
    """Quarantined race_results rows, each with the first failed check as its reason.

    Checks in order: unusable_session, unscheduled, superseded (a later export of the same
    session and driver exists), repeat (n identical rows pass one copy) and bad_value (NaN or
    negative numbers, or a fractional grid or finish position). Identical rows are counted
    with one grouped aggregate first, so every later step works on distinct rows and a heavily
    repeated row never lands in one task whole.
    """
    cols = race_results.columns
    distinct = race_results.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    usable = usable_sessions(session_loads).withColumn("_usable", F.lit(True))
    sched = (
        event_schedule.where(F.col("round_number") >= 1)
        .select("series_id", "season", F.col("round_number").alias("round"))
        .distinct()
        .withColumn("_scheduled", F.lit(True))
    )
    newest = race_results.groupBy("session_key", "driver_id").agg(F.max("exported_at").alias("_newest"))
    flagged = (
        distinct.join(usable, "session_key", "left")
        .join(sched, list(RACE), "left")
        .join(newest, ["session_key", "driver_id"], "left")
    )

    def bad(c: str) -> F.Column:
        return F.isnan(F.col(c)) | (F.col(c) < 0)

    def fractional(c: str) -> F.Column:
        return ~F.isnan(F.col(c)) & (F.col(c) != F.floor(F.col(c)))

    bad_value = (
        bad("grid_position") | bad("position") | bad("points") | fractional("grid_position") | fractional("position")
    )
    early = (
        F.when(F.col("_usable").isNull(), "unusable_session")
        .when(F.col("_scheduled").isNull(), "unscheduled")
        .when(F.col("exported_at") < F.col("_newest"), "superseded")
    )
    # Each distinct row expands to (reason, copies) pairs: an early failure quarantines every
    # copy; otherwise n-1 copies are repeats and the surviving copy may still be a bad value.
    outcomes = F.when(
        early.isNotNull(), F.array(F.struct(early.alias("reason"), F.col("_n").alias("copies")))
    ).otherwise(
        F.array(
            F.struct(F.lit("repeat").alias("reason"), (F.col("_n") - 1).alias("copies")),
            F.struct(
                F.lit("bad_value").alias("reason"),
                F.when(F.coalesce(bad_value, F.lit(False)), F.lit(1).cast("bigint"))
                .otherwise(F.lit(0).cast("bigint"))
                .alias("copies"),
            ),
        )
    )
    expanded = flagged.select(*cols, F.explode(outcomes).alias("_o")).where(F.col("_o.copies") > 0)
    # A heavily repeated row is expanded in chunks of at most COPY_CHUNK copies; the chunks are
    # spread over tasks first, so no task emits all copies of a hot row.
    chunk = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_o.copies") - 1) / COPY_CHUNK).cast("long")))
    chunks = expanded.select(*cols, F.col("_o.reason").alias("reason"), F.col("_o.copies").alias("_copies"), chunk.alias("_chunk"))
    sized = chunks.withColumn(
        "_n", F.least(F.lit(COPY_CHUNK).cast("long"), F.col("_copies") - F.col("_chunk") * COPY_CHUNK).cast("int")
    ).repartition(F.xxhash64(*cols, "_chunk"))
    copies = sized.select(*cols, "reason", F.explode(F.array_repeat(F.lit(1), F.col("_n"))).alias("_copy"))
    return copies.select(*cols, "reason")

"""A stored feature table that is brought up to date as exports, laps and samples arrive.

The table is append-only. Each refresh appends the rows that it found to differ as one new version, and
readers take the latest version of every row, so a reader never sees half of an update and a refresh that
was stopped can simply be run again.

A refresh looks at raw laps, samples and exports only for races that later rows belong to. All other
races are taken from the stored table itself, which holds everything that features are made of. Features
are then computed anew for the series that these races can reach through a driver's or team's history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import RACE, ROW_KEY
from paddock.operators.cleaning import CLEAN_COLUMNS, clean_results
from paddock.operators.features import FEATURE_COLUMNS, feature_table
from paddock.sources import landing
from paddock.sources.storage import read_appended
from paddock.sources.tables import Tables

#: When a row of a landing table became known.
ARRIVAL = {
    "race_results": "exported_at",
    "session_laps": "landed_at",
    "weather_samples": "received_at",
    "session_loads": "started_at",
}

STORED = """
    series_id long, season int, round int, driver_id long, driver string, driver_number int, driver_name string,
    team string, grid_position int, finish_position int, points double, status string, event_name string,
    circuit string, dnf int, position_gain int, driver_recent_form double, team_performance double,
    dnf_rate_last5 double, driver_points_before_race double, driver_standings_pos int, weighted_finish_form double,
    avg_position_gain double, driver_vs_field double, team_points_before_race double, constructor_standings_pos int,
    gap_to_pole double, teammate_delta double, is_wet_race int, air_temp double,
    version long, change string, changed_columns array<string>
"""


def latest_version(stored: DataFrame) -> DataFrame:
    """The feature table as of the last refresh: every row's latest version, removed rows left out."""
    values = [c for c in stored.columns if c not in ROW_KEY]
    latest = stored.groupBy(*ROW_KEY).agg(F.max_by(F.struct(*values), "version").alias("_row"))
    return latest.select(*ROW_KEY, "_row.*").where(~F.col("change").eqNullSafe("removed")).select(*FEATURE_COLUMNS)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """The feature table stored at ``path``; empty if nothing was stored yet."""
    return latest_version(read_appended(spark, path, STORED))


def _append(rows: DataFrame, path: str) -> None:
    rows.write.mode("append").partitionBy("season").parquet(path)


def store_features(tables: Tables, path: str, until: datetime) -> None:
    """Store the feature table made from all rows that had arrived by ``until``, as version 0 of a new table."""
    known = {name: getattr(tables, name).where(F.col(arrived) <= F.lit(until)) for name, arrived in ARRIVAL.items()}
    loads = known["session_loads"]
    table = feature_table(
        clean_results(landing.collect_results(known["race_results"], tables.event_schedule, loads)),
        landing.collect_qualifying(known["session_laps"], loads),
        landing.collect_weather(known["weather_samples"], loads),
    )
    unchanged = {"change": F.lit(None).cast("string"), "changed_columns": F.lit(None).cast("array<string>")}
    _append(table.withColumns({"version": F.lit(0).cast("long"), **unchanged}), path)


def races_with_news(tables: Tables, since: datetime) -> DataFrame:
    """Races that rows arriving after ``since`` belong to, or whose session first loaded after it."""
    first_ok = tables.session_loads.where(F.col("outcome") == "ok").groupBy("session_key").agg(F.min("started_at").alias("at"))
    loaded = first_ok.where(F.col("at") > F.lit(since)).select("session_key")
    found = []
    for name in ("race_results", "session_laps", "weather_samples"):
        rows = getattr(tables, name)
        found.append(rows.where(F.col(ARRIVAL[name]) > F.lit(since)).select(*RACE).distinct())
        found.append(rows.join(loaded, "session_key", "left_semi").select(*RACE).distinct())
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.distinct()


def _linked(series: DataFrame, careers: DataFrame) -> DataFrame:
    """The given series and all others that one of their drivers has raced in."""
    drivers = careers.join(series, "series_id", "left_semi").select("driver_id").distinct()
    return careers.join(drivers, "driver_id", "left_semi").select("series_id").union(series).distinct()


def _differs(name: str, kind: str) -> Column:
    old, new = F.col(f"old.{name}"), F.col(f"new.{name}")
    if kind != "double":
        return ~old.eqNullSafe(new)
    far = F.abs(old - new) > F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs(new))
    return (old.isNull() != new.isNull()) | F.coalesce(far, F.lit(False))


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that differ between two feature tables, with the new values, ``change`` and ``changed_columns``.

    ``change`` is ``added``, ``removed`` or ``changed``. Removed rows keep their key only. Doubles differ from a
    relative distance of 1e-9 on, and two nulls are equal.
    """
    kinds = dict(new.dtypes)
    values = [c for c in FEATURE_COLUMNS if c not in ROW_KEY]
    columns = F.array_compact(F.array(*[F.when(_differs(c, kinds[c]), F.lit(c)) for c in sorted(values)]))
    sides = [df.withColumn("here", F.lit(True)).alias(side) for df, side in ((old, "old"), (new, "new"))]
    same_key = [F.col(f"old.{c}") == F.col(f"new.{c}") for c in ROW_KEY]
    change = (
        F.when(F.col("old.here").isNull(), "added").when(F.col("new.here").isNull(), "removed").when(F.size(columns) > 0, "changed")
    )
    return (
        sides[0].join(sides[1], same_key, "full")
        .select(
            *[F.coalesce(f"new.{c}", f"old.{c}").alias(c) for c in ROW_KEY],
            *[F.col(f"new.{c}") for c in values],
            change.alias("change"),
            F.when(change == "changed", columns).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        )
        .where(F.col("change").isNotNull())
    )


def refresh_features(tables: Tables, path: str, since: datetime) -> DataFrame:
    """Bring the table stored at ``path`` up to date with all rows that arrived after ``since``.

    Returns the key of every row that changed, how, and in which columns. A second call finds nothing to do.
    """
    spark = tables.spark
    stored = read_appended(spark, path, STORED)
    version = (stored.agg(F.max("version")).first()[0] or 0) + 1
    old = latest_version(stored).persist()

    # Cached, their true sizes are known, and small ones are broadcast to the scans of laps and samples.
    news = races_with_news(tables, since).persist()
    news.count()
    exports, laps, samples = (
        getattr(tables, name).join(news, list(RACE), "left_semi") for name in ("race_results", "session_laps", "weather_samples")
    )
    kept = old.join(news, list(RACE), "left_anti")
    landed = clean_results(landing.collect_results(exports, tables.event_schedule, tables.session_loads))
    cleaned = kept.select(*CLEAN_COLUMNS).unionByName(landed.select(*CLEAN_COLUMNS)).persist()
    # A stored gap is already filled with the race's median, which filling again does not change.
    gaps = kept.select(*RACE, "driver", "gap_to_pole").dropDuplicates([*RACE, "driver"])
    qualifying = gaps.unionByName(landing.collect_qualifying(laps, tables.session_loads).select(*gaps.columns))
    skies = kept.select(*RACE, "is_wet_race", "air_temp").dropDuplicates(list(RACE))
    weather = skies.unionByName(landing.collect_weather(samples, tables.session_loads))

    careers = cleaned.select("series_id", "driver_id").union(old.select("series_id", "driver_id")).distinct().persist()
    reached = _linked(news.select("series_id").distinct(), careers).persist()
    needed = _linked(reached, careers)
    new = feature_table(cleaned.join(needed, "series_id", "left_semi"), qualifying, weather)
    changes = changed_rows(*[df.join(reached, "series_id", "left_semi") for df in (old, new)])
    _append(changes.withColumn("version", F.lit(version).cast("long")), path)
    for cached in (reached, careers, cleaned, news, old):
        cached.unpersist()
    written = read_appended(spark, path, STORED).where(F.col("version") == version)
    return written.select(*ROW_KEY, "change", "changed_columns")

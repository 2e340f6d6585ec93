"""Exports read as a stream, and the results and standings that they add up to.

Each micro-batch keeps the exports of usable sessions in scheduled rounds and appends them to a stored
table, partitioned by season. The results are the latest stored export of every driver-race, so a
correction counts from the moment it lands, in whatever order exports arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from paddock import RACE, ROW_KEY
from paddock.functions.columns import nan_to_null
from paddock.operators.cleaning import clean_results
from paddock.sources.landing import keep_usable, latest_exports, scheduled_rounds
from paddock.sources.schemas import RACE_RESULTS
from paddock.sources.storage import append_stream, read_appended, stream_table

FROM_EXPORTS = (
    *ROW_KEY, "exported_at", "session_key", "driver_number", "abbreviation", "full_name", "team_name",
    "grid_position", "position", "points", "status",
)
STORED_EXPORTS = StructType([RACE_RESULTS[c] for c in FROM_EXPORTS]).add("event_name", StringType()).add("circuit_name", StringType())


def landable(exports: DataFrame, event_schedule: DataFrame, session_loads: DataFrame) -> DataFrame:
    """Exports of usable sessions in scheduled rounds, with the schedule's names and NaN as NULL."""
    usable = keep_usable(exports.select(*FROM_EXPORTS), session_loads)
    named = usable.join(scheduled_rounds(event_schedule), list(RACE), "inner")
    clean = {c: nan_to_null(c) for c in ("grid_position", "position", "points")}
    return named.withColumns(clean).select(*STORED_EXPORTS.fieldNames())


def current_results(spark: SparkSession, path: str) -> DataFrame:
    """The raw results table: the latest stored export of every driver-race."""
    latest = latest_exports(read_appended(spark, path, STORED_EXPORTS), ROW_KEY)
    return latest.select(
        *ROW_KEY, "driver_number", "abbreviation", "full_name", "team_name",
        "grid_position", "position", "points", "status", "event_name", "circuit_name",
    )


def standings(cleaned: DataFrame) -> DataFrame:
    """Championship standings per series and season from cleaned results."""
    per_driver = cleaned.groupBy("series_id", "season", "driver_id").agg(
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("points_total"),
        F.count(F.lit(1)).alias("races"),
    )
    pos = F.rank().over(Window.partitionBy("series_id", "season").orderBy(F.col("points_total").desc()))
    return per_driver.select("series_id", "season", "driver_id", "points_total", "races", pos.cast("int").alias("standings_pos"))


def run_results_stream(
    spark: SparkSession,
    race_results_path: str,
    event_schedule: DataFrame,
    session_loads: DataFrame,
    path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append every export that has landed so far to the table at ``path``, then stop; a restart goes on from there."""
    exports = stream_table(spark, race_results_path, RACE_RESULTS, max_files_per_trigger)
    append_stream(landable(exports, event_schedule, session_loads), path, checkpoint)


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    """The cleaned results table as of the exports stored by now."""
    return clean_results(current_results(spark, path))


def read_standings(spark: SparkSession, path: str) -> DataFrame:
    """Driver standings per series and season as of the exports stored by now."""
    return standings(read_cleaned(spark, path))

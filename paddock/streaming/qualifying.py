"""Qualifying laps read as a stream, and each driver's provisional grid place after every lap.

The stream appends the timed laps of usable sessions to a stored table, partitioned by season. Estimates
are taken from the stored laps in the order in which they were driven, not in which they arrived, so a late
lap corrects every estimate from its end on and none before it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock import RACE
from paddock.operators.race_eve import form_before_race
from paddock.sources.landing import keep_usable
from paddock.sources.schemas import SESSION_LAPS
from paddock.sources.storage import append_stream, read_appended, stream_table

STORED_LAPS = StructType([SESSION_LAPS[c] for c in ("session_key", *RACE, "driver", "lap_number", "lap_ms", "lap_start")])
#: A task sorts its laps several times in memory, so their number per task stays the same however many are stored.
LAPS_PER_TASK = 100_000


def run_laps_stream(
    spark: SparkSession,
    laps_path: str,
    session_loads: DataFrame,
    path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append all new timed qualifying laps to the table at ``path``, then stop; a restart goes on from there."""
    laps = stream_table(spark, laps_path, SESSION_LAPS, max_files_per_trigger)
    timed = laps.where((F.col("session_type") == "Q") & F.col("lap_ms").isNotNull())
    append_stream(keep_usable(timed.select(*STORED_LAPS.fieldNames()), session_loads), path, checkpoint)


def provisional_grid(laps: DataFrame) -> DataFrame:
    """One row per timed lap: the driver's best lap, grid place and gap to pole at the instant it ends.

    Laps that end at the same instant count for each other. A driver's place is one more than the number of
    drivers who are strictly faster by then. Those are looked up among the session's improvements, the laps
    that were their driver's fastest so far: a handful per driver, held once per session.
    """
    once = laps.dropDuplicates(["session_key", "driver", "lap_number"]).withColumn(
        "ended_at", F.timestamp_micros(F.unix_micros("lap_start") + F.col("lap_ms") * 1000)
    )
    session = Window.partitionBy("session_key")
    own = Window.partitionBy("session_key", "driver").orderBy("ended_at")
    earlier = own.orderBy("ended_at", "lap_ms", "lap_number").rowsBetween(Window.unboundedPreceding, -1)
    before = F.min("lap_ms").over(earlier)
    timed = once.select(
        "*", F.min("lap_ms").over(own).alias("best_lap_ms"), (before.isNull() | (F.col("lap_ms") < before)).alias("improves")
    )
    improvement = F.when(F.col("improves"), F.struct("driver", "lap_ms", "ended_at"))
    placed = timed.select(
        "*",
        F.min("lap_ms").over(session.orderBy("ended_at")).alias("pole"),
        F.collect_list(improvement).over(session).alias("improvements"),
    )
    faster = F.filter(
        "improvements", lambda lap: (lap["lap_ms"] < F.col("best_lap_ms")) & (lap["ended_at"] <= F.col("ended_at"))
    )
    return placed.select(
        "session_key", *RACE, "driver", "lap_number", "ended_at", "best_lap_ms",
        (F.size(F.array_distinct(F.transform(faster, lambda lap: lap["driver"]))) + 1).alias("provisional_grid"),
        ((F.col("best_lap_ms") - F.col("pole")) / F.lit(1000.0)).alias("gap_to_pole"),
    )


def read_estimates(spark: SparkSession, path: str, cleaned: DataFrame) -> DataFrame:
    """Grid place and estimated finish after every lap stored by now.

    The estimate weighs the provisional grid place (0.6) against the driver's form before the race (0.4) and is
    NULL for a driver without earlier results.
    """
    laps = read_appended(spark, path, STORED_LAPS)
    parts = max(1, math.ceil(laps.count() / LAPS_PER_TASK))
    form = form_before_race(cleaned, laps.select(*RACE, "driver").distinct())
    estimate = F.col("provisional_grid") * F.lit(0.6) + F.col("weighted_finish_form") * F.lit(0.4)
    return (
        provisional_grid(laps.repartition(parts, "session_key"))
        .repartition(parts, *RACE, "driver")
        .join(form, [*RACE, "driver"], "left")
        .select(
            "session_key", *RACE, "driver", "lap_number", "ended_at", "best_lap_ms", "provisional_grid", "gap_to_pole",
            estimate.alias("estimated_finish"),
        )
    )

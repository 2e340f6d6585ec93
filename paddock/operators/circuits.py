"""Per-circuit profile of results: how often a venue hosts, how races end there, how often wet.

Circuits are few and one venue may host a large share of all rounds, so rows are first
reduced to one per race (partial aggregation), and only race-level rows are grouped by
circuit; the fixed-size circuits table is then joined for names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock import RACE


def race_circuits(event_schedule: DataFrame) -> DataFrame:
    """Circuit of every scheduled race (latest publication wins)."""
    latest = F.max(F.struct("published_at", "event_key", "circuit_id")).alias("_s")
    return (
        event_schedule.where(F.col("round_number") >= 1)
        .groupBy("series_id", "season", F.col("round_number").alias("round"))
        .agg(latest)
        .select(*RACE, F.col("_s.circuit_id").alias("circuit_id"))
    )


def circuit_summary(cleaned: DataFrame, event_schedule: DataFrame, circuits: DataFrame, weather: DataFrame) -> DataFrame:
    """Per circuit: races with results, result rows, non-finish rate, mean positions gained and
    the share of races with weather data that were wet."""
    per_race = cleaned.groupBy(*RACE).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("dnf").alias("_dnf"),
        F.sum(F.col("grid_position") - F.col("finish_position")).alias("_gain"),
    )
    races = per_race.join(race_circuits(event_schedule), list(RACE)).join(
        weather.select(*RACE, "is_wet_race"), list(RACE), "left"
    )
    per_circuit = races.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("races"),
        F.sum("_n").alias("result_rows"),
        (F.sum("_dnf") / F.sum("_n")).alias("dnf_rate"),
        (F.sum("_gain") / F.sum("_n")).alias("mean_position_gain"),
        F.try_divide(F.sum("is_wet_race").cast("double"), F.count("is_wet_race").cast("double")).alias("wet_race_share"),
    )
    names = circuits.select("circuit_id", "circuit_name", "country")
    return per_circuit.join(F.broadcast(names), "circuit_id", "left").select(
        "circuit_id", "circuit_name", "country", "races", "result_rows", "dnf_rate", "mean_position_gain", "wet_race_share"
    )

"""Cleaning of the landed raw results and the non-finish summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import dnf_flag, fill_position, is_not_non_starter

CLEAN_COLUMNS = (
    "series_id",
    "season",
    "round",
    "driver",
    "driver_id",
    "driver_number",
    "driver_name",
    "team",
    "grid_position",
    "finish_position",
    "points",
    "status",
    "event_name",
    "circuit",
    "dnf",
)


def clean_results(raw_results: DataFrame, field_size: int = 20) -> DataFrame:
    """Cleaned results: renamed columns, a non-finish flag, filled positions, no non-starters.

    Missing grid and finish positions become the field size; other values are truncated to
    integers, so a pit-lane start (grid 0) and a classified non-finisher keep their values.
    The always-empty qualifying columns are dropped.
    """
    return raw_results.where(is_not_non_starter("status")).select(
        "series_id",
        "season",
        "round",
        F.col("abbreviation").alias("driver"),
        "driver_id",
        "driver_number",
        F.col("full_name").alias("driver_name"),
        F.col("team_name").alias("team"),
        fill_position("grid_position", field_size).alias("grid_position"),
        fill_position("position", field_size).alias("finish_position"),
        "points",
        "status",
        "event_name",
        F.col("circuit_name").alias("circuit"),
        dnf_flag("status").alias("dnf"),
    )


def dnf_summary(cleaned: DataFrame) -> DataFrame:
    """One row: rows, non-finish rows, their percentage and the finisher rows that remain."""
    agg = cleaned.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.col("dnf").cast("bigint")), F.lit(0).cast("bigint")).alias("dnf_rows"),
    )
    return agg.select(
        "rows",
        "dnf_rows",
        F.try_divide(F.col("dnf_rows") * F.lit(100.0), F.col("rows").cast("double")).alias("dnf_pct"),
        (F.col("rows") - F.col("dnf_rows")).alias("finisher_rows"),
    )

"""Incremental landing: merging new export batches, and a resumable collection job.

Both append to stored tables and let readers take what counts. `ResumableCollection` lands sessions slice
by slice. A slice's rows are written first and its sessions are logged after that, so a stop loses one
slice at most and readers never see part of one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from paddock import RACE
from paddock.sources import landing
from paddock.sources.schemas import RACE_RESULTS, SESSION_LAPS, WEATHER_SAMPLES
from paddock.sources.storage import read_appended
from paddock.sources.tables import Tables
from paddock.streaming.results import current_results, landable


def export_batches(race_results: DataFrame, batches: int) -> list[DataFrame]:
    """Cut the exports into consecutive batches at quantiles of exported_at."""
    probs = [i / batches for i in range(1, batches)]
    cuts = race_results.agg(F.percentile_approx(F.unix_micros("exported_at"), probs, 10000)).first()[0] if probs else []
    # Compared as timestamps, the bounds reach the Parquet scan.
    edges = [None, *[F.timestamp_micros(F.lit(c)) for c in cuts or []], None]
    out = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        batch = race_results if lo is None else race_results.where(F.col("exported_at") >= lo)
        out.append(batch if hi is None else batch.where(F.col("exported_at") < hi))
    return out


def merge_exports(path: str, batch: DataFrame, event_schedule: DataFrame, session_loads: DataFrame) -> None:
    """Merge one batch of race_results rows into the stored results, which `current_results` reads.

    A later export takes the place of the stored one. An equal or earlier one changes nothing.
    """
    rows = landable(batch, event_schedule, session_loads)
    rows.write.mode("append").partitionBy("season").parquet(path)


def upsert_results(spark: SparkSession, tables: Tables, path: str, batches: int = 4) -> DataFrame:
    """Merge the exports into the results stored at ``path`` batch by batch and return the stored results."""
    for batch in export_batches(tables.race_results, batches):
        merge_exports(path, batch, tables.event_schedule, tables.session_loads)
    return current_results(spark, path)


PROGRESS = "session_key long, slice_id string"

# What is kept of a landed session: its exports, each driver's best laps and its distinct weather samples.
LANDED = {
    "results": StructType([f for f in RACE_RESULTS if f.name in ("session_key", "exported_at", *landing.RESULT_COLUMNS)]),
    "qualifying": StructType([SESSION_LAPS[c] for c in ("session_key", *RACE, "session_type", "driver", "lap_ms")]),
    "weather": StructType([WEATHER_SAMPLES[c] for c in ("session_key", *RACE, "sample_ts", "rainfall", "air_temp")]),
}


class ResumableCollection:
    """Landing of results, qualifying gaps and weather under one state folder, in slices of sessions.

    Several sessions can hold the same race, so what is stored belongs to sessions, and `read` makes the
    race tables from it.
    """

    def __init__(self, spark: SparkSession, tables: Tables, state: str, slices: int = 4):
        self.spark, self.tables, self.state, self.slices = spark, tables, state, slices

    def progress(self) -> DataFrame:
        """The sessions landed so far, each with the slice that brought it."""
        return read_appended(self.spark, f"{self.state}/progress", PROGRESS)

    def pending(self) -> DataFrame:
        """Sessions that have loaded but not landed, and the slice each belongs to."""
        loaded = landing.usable_sessions(self.tables.session_loads)
        left = loaded.join(self.progress().select("session_key"), "session_key", "left_anti")
        return left.select("session_key", F.pmod(F.xxhash64("session_key"), F.lit(self.slices)).cast("int").alias("slice"))

    def run(self, most_slices: int | None = None) -> int:
        """Land pending sessions, one pass over the landing tables for each slice; returns how many slices had any."""
        waiting = sorted(r[0] for r in self.pending().select("slice").distinct().collect())[:most_slices]
        for number in waiting:
            sessions = self.pending().where(F.col("slice") == number).select("session_key").persist()
            slice_id = uuid.uuid4().hex
            self._write(sessions, slice_id)
            landed = sessions.select("session_key", F.lit(slice_id).alias("slice_id"))
            landed.coalesce(1).write.mode("append").parquet(f"{self.state}/progress")
            sessions.unpersist()
        return len(waiting)

    def _write(self, sessions: DataFrame, slice_id: str) -> None:
        t = self.tables
        laps = t.session_laps.where(F.col("session_type") == "Q").join(sessions, "session_key", "left_semi")
        per_driver = laps.groupBy("session_key", *RACE, "session_type", "driver").agg(F.min("lap_ms").alias("lap_ms"))
        samples = t.weather_samples.join(sessions, "session_key", "left_semi")
        rows = {
            "results": t.race_results.join(sessions, "session_key", "left_semi"),
            "qualifying": per_driver,
            "weather": samples.select(*LANDED["weather"].fieldNames()).dropDuplicates(["session_key", "sample_ts"]),
        }
        for name, df in rows.items():
            stamped = df.select(*LANDED[name].fieldNames(), F.lit(slice_id).alias("slice_id"))
            stamped.write.mode("append").partitionBy("slice_id").parquet(f"{self.state}/{name}")

    def read(self, name: str) -> DataFrame:
        """One landed table, ``results``, ``qualifying`` or ``weather``, from the sessions that are logged."""
        t = self.tables
        stored = read_appended(self.spark, f"{self.state}/{name}", StructType([*LANDED[name].fields]).add("slice_id", StringType()))
        rows = stored.join(self.progress().select("slice_id").distinct(), "slice_id", "left_semi").drop("slice_id")
        if name == "results":
            return landing.collect_results(rows, t.event_schedule, t.session_loads)
        if name == "qualifying":
            return landing.collect_qualifying(rows, t.session_loads)
        return landing.collect_weather(rows, t.session_loads)

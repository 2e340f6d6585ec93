"""Weather samples read as a stream, and the race weather that they add up to.

Samples may arrive days late and out of order, and none is discarded. The stream keeps no state: it
appends the samples of usable sessions to a stored table, partitioned by season, and a race's weather is
taken from its distinct stored samples, so a sample counts once however often it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paddock import RACE
from paddock.sources.landing import keep_usable, race_weather
from paddock.sources.schemas import WEATHER_SAMPLES
from paddock.sources.storage import append_stream, read_appended, stream_table

STORED_SAMPLES = StructType([WEATHER_SAMPLES[c] for c in ("session_key", *RACE, "sample_ts", "rainfall", "air_temp")])


def run_weather_stream(
    spark: SparkSession,
    weather_path: str,
    session_loads: DataFrame,
    path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append all new samples to the table at ``path``, then stop; a restart goes on from there."""
    samples = stream_table(spark, weather_path, WEATHER_SAMPLES, max_files_per_trigger)
    append_stream(keep_usable(samples.select(*STORED_SAMPLES.fieldNames()), session_loads), path, checkpoint)


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    """Whether each race was wet, and its mean air temperature, as of the samples stored by now."""
    return race_weather(read_appended(spark, path, STORED_SAMPLES).dropDuplicates(["session_key", "sample_ts"]))

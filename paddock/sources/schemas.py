"""Declared schemas of the landing tables.

Every scan uses these instead of inferring types, so a malformed file fails loudly and column
types never drift between loads.
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


CIRCUITS = _schema(
    ("circuit_id", LongType(), False),
    ("circuit_name", StringType(), False),
    ("locality", StringType(), False),
    ("country", StringType(), False),
    ("length_m", IntegerType(), False),
    ("turns", IntegerType(), False),
    ("opened_year", IntegerType(), True),
)

EVENT_SCHEDULE = _schema(
    ("event_key", LongType(), False),
    ("series_id", LongType(), False),
    ("series_name", StringType(), False),
    ("season", IntegerType(), False),
    ("round_number", IntegerType(), False),
    ("event_name", StringType(), False),
    ("location", StringType(), False),
    ("circuit_id", LongType(), False),
    ("event_format", StringType(), False),
    ("event_date", TimestampType(), False),
    ("published_at", TimestampType(), False),
)

RACE_RESULTS = _schema(
    ("session_key", LongType(), False),
    ("series_id", LongType(), False),
    ("season", IntegerType(), False),
    ("round", IntegerType(), False),
    ("driver_id", LongType(), False),
    ("driver_number", IntegerType(), False),
    ("abbreviation", StringType(), False),
    ("full_name", StringType(), False),
    ("team_id", LongType(), False),
    ("team_name", StringType(), False),
    ("grid_position", DoubleType(), True),
    ("position", DoubleType(), True),
    ("points", DoubleType(), True),
    ("status", StringType(), True),
    ("q1", StringType(), True),
    ("q2", StringType(), True),
    ("q3", StringType(), True),
    ("exported_at", TimestampType(), False),
)

SESSION_LAPS = _schema(
    ("session_key", LongType(), False),
    ("series_id", LongType(), False),
    ("season", IntegerType(), False),
    ("round", IntegerType(), False),
    ("session_type", StringType(), False),
    ("circuit_id", LongType(), False),
    ("driver", StringType(), False),
    ("driver_number", IntegerType(), False),
    ("lap_number", IntegerType(), False),
    ("lap_ms", LongType(), True),
    ("sector1_ms", LongType(), True),
    ("sector2_ms", LongType(), True),
    ("sector3_ms", LongType(), True),
    ("compound", StringType(), True),
    ("is_deleted", BooleanType(), True),
    ("deleted_reason", StringType(), True),
    ("lap_start", TimestampType(), False),
    ("landed_at", TimestampType(), False),
)

WEATHER_SAMPLES = _schema(
    ("session_key", LongType(), False),
    ("series_id", LongType(), False),
    ("season", IntegerType(), False),
    ("round", IntegerType(), False),
    ("sample_ts", TimestampType(), False),
    ("air_temp", DoubleType(), True),
    ("track_temp", DoubleType(), True),
    ("humidity", DoubleType(), True),
    ("pressure", DoubleType(), True),
    ("rainfall", BooleanType(), True),
    ("wind_speed", DoubleType(), True),
    ("wind_direction", IntegerType(), True),
    ("received_at", TimestampType(), False),
)

SESSION_LOADS = _schema(
    ("load_id", LongType(), False),
    ("session_key", LongType(), False),
    ("series_id", LongType(), False),
    ("season", IntegerType(), False),
    ("round", IntegerType(), False),
    ("session_type", StringType(), False),
    ("attempt", IntegerType(), False),
    ("started_at", TimestampType(), False),
    ("finished_at", TimestampType(), True),
    ("outcome", StringType(), False),
    ("message", StringType(), True),
)

SCHEMAS = {
    "circuits": CIRCUITS,
    "event_schedule": EVENT_SCHEDULE,
    "race_results": RACE_RESULTS,
    "session_laps": SESSION_LAPS,
    "weather_samples": WEATHER_SAMPLES,
    "session_loads": SESSION_LOADS,
}

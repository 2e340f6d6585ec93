"""Batch runs that write the stored tables and print their reports.

    python -m paddock.plans.runs --root <landing folder> --out <output folder> [--steps land,clean,features]

Each step reads the landing tables, writes its tables under the output folder (Parquet,
partitioned by season where the table has one) and prints a short report. Steps are
independent: each rebuilds what it needs from the landing tables through one lazy plan.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from paddock.operators import cleaning, features
from paddock.plans.inputs import RaceData
from paddock.session import local_session
from paddock.sources import landing
from paddock.sources.tables import write_table


def land(spark: SparkSession, root: str, out: str) -> None:
    """Raw results, qualifying and weather tables; rejected sessions and quarantined rows beside them."""
    d = RaceData(spark, root)
    t = d.tables
    rejected = landing.rejected_sessions(t.session_loads, t.race_results, t.session_laps, t.weather_samples)
    write_table(rejected, f"{out}/rejected_sessions", partition_by=())
    stored = spark.read.parquet(f"{out}/rejected_sessions")
    print(f"sessions that never loaded, dropped whole: {stored.count()}")
    stored.orderBy("session_key").show(20, truncate=False)
    write_table(d.raw_results, f"{out}/raw_results")
    write_table(d.qualifying, f"{out}/qualifying")
    write_table(d.weather, f"{out}/weather")
    quarantine = landing.validate_results(t.race_results, t.event_schedule, t.session_loads)
    write_table(quarantine, f"{out}/quarantined_results", partition_by=())
    spark.read.parquet(f"{out}/quarantined_results").groupBy("reason").count().orderBy("reason").show(truncate=False)


def clean(spark: SparkSession, root: str, out: str) -> None:
    """Cleaned results table and the non-finish summary."""
    cleaned = RaceData(spark, root).cleaned
    write_table(cleaned, f"{out}/cleaned_results")
    summary = cleaning.dnf_summary(spark.read.parquet(f"{out}/cleaned_results")).first()
    print(
        f"rows {summary['rows']}, non-finishes {summary['dnf_rows']} "
        f"({summary['dnf_pct'] or 0.0:.1f}%), finisher rows {summary['finisher_rows']}"
    )


def build_features(spark: SparkSession, root: str, out: str) -> None:
    """Feature table and its leak-free twin, with null counts per column."""
    d = RaceData(spark, root)
    write_table(d.features, f"{out}/features")
    write_table(d.strict_features, f"{out}/strict_features")
    stored = spark.read.parquet(f"{out}/features")
    nulls = features.null_audit(stored).where(F.col("null_count") > 0)
    print("missing values per feature column:")
    nulls.show(40, truncate=False)


STEPS = {"land": land, "clean": clean, "features": build_features}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--root", required=True, help="folder of landing tables")
    parser.add_argument("--out", required=True, help="folder for written tables")
    parser.add_argument("--steps", default="land,clean,features")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or local_session()
    for step in args.steps.split(","):
        STEPS[step](spark, args.root, args.out)


if __name__ == "__main__":
    main()

"""Scans of the landing tables and the generic CSV and Parquet sinks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paddock.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of a landing table: ``<root>/<name>.parquet`` (a file or a folder of files)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landing table with its declared schema.

    The declared schema lets Spark prune columns and push filters into the Parquet reader
    without a schema-inference pass over the files.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the landing tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Scan a headered CSV table; an empty field is a missing value."""
    return spark.read.schema(schema).option("header", True).option("nullValue", "").csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a headered CSV table, creating its folder."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("season",)) -> None:
    """Overwrite a Parquet table, partitioned (by season by default) for partition pruning."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def union_sessions(frames: list[DataFrame]) -> DataFrame:
    """Append per-session tables by column name, keeping duplicates; missing columns are NULL."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out

"""Stored tables that only grow: batches are appended, and readers take the latest row of each key.

Appending needs no look at what is stored, costs the same however large the table is, and does no harm
when a batch is appended again after a failure: the copies are equal, so one of them is read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_appended(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows appended so far, copies and outdated rows included; empty if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _is_folder(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def stream_table(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A landing table read as a stream of files.

    A table stored as one file is streamed from its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_folder(spark, path):
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def append_stream(rows: DataFrame, path: str, checkpoint: str, partition_by: str | None = "season") -> None:
    """Append everything that a stream has to offer by now to a stored table, then stop.

    Spark's file sink writes each micro-batch exactly once, also when the stream is started again.
    """
    writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.trigger(availableNow=True).start().awaitTermination()

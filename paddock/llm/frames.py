"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import scratch_path


def tasks(spark: SparkSession) -> int:
    """How many partitions a keyed exchange uses: the session's setting, which follows the data's size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame once to the shared checkpoint folder and read it back.

    Later steps read files that every executor can reach, so a lost executor never causes the
    work behind them to run again.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def column(name: str) -> Column:
    """The column with exactly this name, whatever characters it has."""
    return F.col("`" + name.replace("`", "``") + "`")


def pack(docs: DataFrame, *keys: str) -> DataFrame:
    """The columns ``keys``, and all others in a struct ``rest``, where their names can't clash with anything."""
    others = [column(c).alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in keys]
    return docs.select(*keys, F.struct(F.lit(0).alias("none"), *others).alias("rest"))


def unpack(packed: DataFrame, docs: DataFrame, *keys: str) -> DataFrame:
    """The columns of ``docs`` again, from what `pack` made of it."""
    return packed.select(*[F.col(c if c in keys else f"rest.c{i}").alias(c) for i, c in enumerate(docs.columns)])


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 200_000) -> Iterator[pa.RecordBatch]:
    """Regroup a partition sorted by an integer ``key`` so that no key is split between two batches."""
    held: list[pa.RecordBatch] = []
    count, enough = 0, rows
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count < enough:
            continue
        merged = pa.concat_batches(held)
        keys = merged.column(key).to_numpy()
        cut = int(keys.searchsorted(keys[-1]))
        if cut:
            yield merged.slice(0, cut)
        held = [merged.slice(cut)]
        count = len(merged) - cut
        enough = max(rows, 2 * count)
    if count:
        yield pa.concat_batches(held)

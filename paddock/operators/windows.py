"""Generic point-in-time window operators.

Each helper returns a Column computed over a window whose order is total within its
partition, so values never depend on row order or partitioning. Frames count rows and stop
one row before the current one, so a feature only sees earlier rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import ensure_checkpoint_dir

from paddock.functions.columns import col


def _spec(partition: Sequence[str], order: Sequence[str | Column]):
    return Window.partitionBy(*partition).orderBy(*order)


def lagged_mean(value: str | Column, partition: Sequence[str], order: Sequence[str | Column], rows: int | None) -> Column:
    """Mean of `value` over the previous `rows` rows (all earlier rows if None); NULL on the first."""
    start = Window.unboundedPreceding if rows is None else -rows
    return F.avg(col(value)).over(_spec(partition, order).rowsBetween(start, -1))


def running_total_before(value: str | Column, partition: Sequence[str], order: Sequence[str | Column]) -> Column:
    """Sum of non-NULL `value` over all earlier rows, reading 0 on the first row and on any row
    whose immediately previous value is NULL (the total then resumes on the next row)."""
    w = _spec(partition, order)
    earlier = F.sum(col(value)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    previous = F.lag(col(value)).over(w)
    return F.when(previous.isNull(), F.lit(0.0)).otherwise(F.coalesce(earlier, F.lit(0.0)).cast("double"))


def lagged_ewm(value: str | Column, partition: Sequence[str], order: Sequence[str | Column], span: float = 5.0, horizon: int = 100) -> Column:
    """Adjusted exponentially weighted mean of all earlier values; NULL on the first row.

    With b = 1 - 2/(span+1) the result is sum(b^(i-1) x_i) / sum(b^(i-1)), x_1 the most
    recent earlier value. Terms older than `horizon` rows carry a weight below b^horizon
    (under 1e-17 for span 5) and are left out, which keeps the per-row work bounded. The
    earlier values are folded oldest first as acc = acc*b + x, which never overflows.
    The value must be non-NULL (NULLs are skipped by the collection).
    """
    history = F.collect_list(col(value).cast("double")).over(_spec(partition, order).rowsBetween(-horizon, -1))
    return ewm(history, span)


def ewm(history: Column, span: float = 5.0) -> Column:
    """Adjusted exponentially weighted mean of an array of doubles, oldest first; NULL if it is empty."""
    b = 1.0 - 2.0 / (span + 1.0)
    return F.aggregate(
        history,
        F.struct(F.lit(0.0).alias("num"), F.lit(0.0).alias("den")),
        lambda acc, x: F.struct((acc["num"] * b + x).alias("num"), (acc["den"] * b + 1.0).alias("den")),
        lambda acc: F.when(acc["den"] > 0, acc["num"] / acc["den"]),
    )


def group_mean(value: str | Column, partition: Sequence[str]) -> Column:
    """Mean of `value` over the rows sharing the partition key (the row itself included)."""
    return F.avg(col(value)).over(Window.partitionBy(*partition))


def group_zscore(value: str | Column, partition: Sequence[str]) -> Column:
    """(x - mean) / sample std over the group's non-NULL values; NULL x stays NULL.

    When the std is 0 or undefined (fewer than two values) every row of the group gets 0.
    """
    w = Window.partitionBy(*partition)
    x = col(value)
    sd = F.stddev_samp(x).over(w)
    mu = F.avg(x).over(w)
    return F.when(sd > 0, (x - mu) / sd).otherwise(F.lit(0.0))


def group_median_fill(value: str | Column, partition: Sequence[str]) -> Column:
    """Fill NULL with the exact (interpolated) median of the group's non-NULL values."""
    x = col(value)
    return F.coalesce(x, F.median(x).over(Window.partitionBy(*partition)))


def group_rank_desc(value: str | Column, partition: Sequence[str]) -> Column:
    """1 + the number of rows of the group with a strictly greater value (ties share a rank)."""
    return F.rank().over(Window.partitionBy(*partition).orderBy(col(value).desc()))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number all rows 1..n in a total `order` without gathering them into one partition.

    The rows are range-partitioned on the order, numbered within each partition, and shifted by
    the row counts of the earlier partitions (a table with one row per partition). The
    partition numbers are stored with the rows, because a second evaluation of the range
    exchange could draw other boundaries.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_pid", "_local", "_offset")
    )

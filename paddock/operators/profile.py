"""Descriptive reports over the feature table: density, correlations and the grid trend."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.features import BASE_FEATURES

LABEL = "finish_position"


def finish_density(features: DataFrame, points: int = 200, bins: int = 20) -> DataFrame:
    """Gaussian kernel density of finish positions on an evenly spaced grid.

    Bandwidth is the sample std times n^(-1/5). The values are first reduced to counts per
    distinct value (positions take few values), and each distinct value contributes to every
    grid point through a generator, so the work is distinct values x grid points, whatever n.
    scaled_count matches a `bins`-bin histogram.
    """
    x = F.col(LABEL).cast("double")
    stats = features.agg(
        F.count(x).alias("n"), F.stddev_samp(x).alias("sd"), F.min(x).alias("lo"), F.max(x).alias("hi")
    ).first()
    spark = features.sparkSession
    n, sd = stats["n"], stats["sd"]
    lo = float(stats["lo"]) if stats["lo"] is not None else 0.0
    hi = float(stats["hi"]) if stats["hi"] is not None else 0.0
    x_j = F.lit(lo) + F.col("id") * F.lit(hi - lo) / F.lit(float(points - 1))
    grid = spark.range(0, points, numPartitions=1).select(
        F.col("id").cast("int").alias("j"), (x_j if n else F.lit(None).cast("double")).alias("x")
    )
    if n < 2 or sd is None or not sd > 0:
        return grid.select("j", "x", F.lit(None).cast("double").alias("density"), F.lit(None).cast("double").alias("scaled_count"))
    h = sd * n ** -0.2
    counts = features.where(x.isNotNull()).groupBy(x.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    point = F.lit(lo) + F.col("j") * F.lit(hi - lo) / F.lit(float(points - 1))
    contrib = counts.select("_v", "_c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j")).select(
        "j", (F.col("_c") * F.exp(-F.pow(point - F.col("_v"), 2) / F.lit(2 * h * h))).alias("_k")
    )
    summed = contrib.groupBy("j").agg(F.sum("_k").alias("_s"))
    density = F.col("_s") / F.lit(n * h * math.sqrt(2 * math.pi))
    return (
        grid.join(summed, "j", "left")
        .select("j", "x", density.alias("density"), (density * F.lit(n * (hi - lo) / bins)).alias("scaled_count"))
        .orderBy("j")
    )


CORRELATION_VARIABLES = (*BASE_FEATURES, LABEL)


def correlation_matrix(features: DataFrame, variables: tuple[str, ...] = CORRELATION_VARIABLES) -> DataFrame:
    """Strict lower triangle of pairwise-complete Pearson correlations, in one pass.

    Each row yields one (pair, x, y) entry per variable pair through a generator, and a
    grouped aggregate over the pairs combines them on the map side, so the shuffle carries
    one partial row per pair and task whatever the row count.
    """
    pairs = [(variables[i], variables[j]) for i in range(len(variables)) for j in range(i)]
    entries = F.array(
        *[
            F.struct(
                F.lit(a).alias("var_a"),
                F.lit(b).alias("var_b"),
                F.col(a).cast("double").alias("x"),
                F.col(b).cast("double").alias("y"),
            )
            for a, b in pairs
        ]
    )
    long = features.select(F.inline(entries)).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = long.groupBy("var_a", "var_b").agg(
        F.covar_samp("x", "y").alias("cov"), F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy")
    )
    corr = F.when((F.col("sx") > 0) & (F.col("sy") > 0), F.try_divide(F.col("cov"), F.col("sx") * F.col("sy")))
    names = features.sparkSession.createDataFrame(pairs, "var_a string, var_b string")
    return names.join(stats, ["var_a", "var_b"], "left").select("var_a", "var_b", corr.alias("corr"))


def target_correlation(features: DataFrame, feature_cols: tuple[str, ...] = BASE_FEATURES) -> DataFrame:
    """Each feature's correlation with the finish label, numbered ascending (NULL last)."""
    matrix = correlation_matrix(features, (*feature_cols, LABEL))
    long = matrix.where(F.col("var_a") == LABEL).select(F.col("var_b").alias("feature"), "corr")
    from pyspark.sql import Window

    # Eight rows: numbering them in one partition is cheap.
    ord_ = F.row_number().over(Window.orderBy(F.col("corr").asc_nulls_last(), F.col("feature")))
    return long.select("feature", "corr", ord_.cast("int").alias("ord"))


def grid_finish_trend(features: DataFrame, points: int = 100, lo: float = 1.0, hi: float = 20.0) -> DataFrame:
    """Least-squares line of finish on grid position, sampled at evenly spaced grid values."""
    x = F.col("grid_position").cast("double")
    y = F.col(LABEL).cast("double")
    fit = features.agg(
        F.try_divide(F.covar_pop(y, x), F.var_pop(x)).alias("slope"), F.avg(x).alias("mx"), F.avg(y).alias("my")
    ).first()
    slope_v = fit["slope"]
    intercept_v = None if slope_v is None else fit["my"] - slope_v * fit["mx"]
    slope = F.lit(slope_v).cast("double")
    intercept = F.lit(intercept_v).cast("double")
    spark = features.sparkSession
    k = spark.range(1, points + 1, numPartitions=1).select(F.col("id").cast("int").alias("k"))
    xs = F.lit(lo) + (F.col("k") - 1) * F.lit(hi - lo) / F.lit(float(points - 1))
    return k.select("k", xs.alias("x"), (intercept + slope * xs).alias("y"), slope.alias("slope"), intercept.alias("intercept"))

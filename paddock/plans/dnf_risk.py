"""How likely each entrant is not to finish, from the features known before the race."""

from __future__ import annotations

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock import ROW_KEY
from paddock.functions.columns import season_weight
from paddock.operators.features import BASE_FEATURES
from paddock.plans.models import assemble, persisted, weighted


def dnf_risk(features: DataFrame, test_season: int = 2025) -> DataFrame:
    """``dnf, dnf_probability, base_rate`` per driver and race of the test season, and their errors printed.

    A logistic model without penalty is fitted on all earlier rows of seasons that have a weight, non-finishers
    included. If those rows have one outcome only, its share is every driver's probability; without any, both are null.
    """
    whole = features.dropna(subset=list(BASE_FEATURES)).withColumn("dnf", F.col("dnf").cast("double"))
    rows = assemble(whole.withColumn("weight", season_weight("season")), BASE_FEATURES)
    train = persisted(weighted(rows.where(F.col("season") < test_season)).select(*ROW_KEY, "features", "dnf", "weight"))
    test = rows.where(F.col("season") == test_season).select(*ROW_KEY, "features", "dnf")
    share = F.try_divide(F.sum(F.col("dnf") * F.col("weight")), F.sum("weight"))
    base, lowest, highest = train.agg(share, F.min("dnf"), F.max("dnf")).first()
    if lowest == highest:
        scored = test.withColumn("dnf_probability", F.lit(base).cast("double"))
    else:
        # Solved by reweighted least squares, which ends at the maximum of the likelihood itself.
        model = GeneralizedLinearRegression(
            family="binomial", link="logit", labelCol="dnf", weightCol="weight", predictionCol="dnf_probability",
            regParam=0.0, maxIter=100, tol=1e-12,
        )
        scored = model.fit(train).transform(test)
    train.unpersist()
    found = scored.select(*ROW_KEY, F.col("dnf").cast("int").alias("dnf"), "dnf_probability", F.lit(base).cast("double").alias("base_rate"))
    errors = found.agg(*[F.avg(F.pow(F.col(c) - F.col("dnf"), 2)) for c in ("dnf_probability", "base_rate")]).first()
    print(f"mean squared holdout error: {errors[0]} with the model, {errors[1]} with the base rate")
    return found

"""Features of a race before it is run, from its qualifying session and strictly earlier races.

A race without results has no rows that the feature windows could stand on, so every qualifying
driver gets a hypothetical row among the real results of the driver and of the team. Hypothetical
rows hold no values and share the number of the next real row. Frames that range over these
numbers therefore see real rows only, and a forecast never counts as a race in anybody's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock import RACE
from paddock.operators.features import BASE_FEATURES, DRIVER_ORDER, TEAM, TEAM_RACE
from paddock.operators.windows import ewm, group_median_fill, group_rank_desc

#: A driver, or one newcomer at one race: newcomers have no driver_id to tell them apart.
_WHO = ("driver_id", "newcomer")


def _number(partition: tuple[str, ...], order: tuple[str, ...]) -> Column:
    earlier = Window.partitionBy(*partition).orderBy(*order, "real").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(F.col("real").cast("int")).over(earlier), F.lit(0)) + 1


def _identified(cleaned: DataFrame, entries: DataFrame) -> DataFrame:
    """Entries with the driver_id and team last seen under their abbreviation in an earlier race of the series."""
    raced = cleaned.groupBy(*RACE, "driver").agg(F.min(F.struct("driver_id", "team")).alias("known"))
    both = entries.withColumn("real", F.lit(False)).unionByName(raced.withColumn("real", F.lit(True)), allowMissingColumns=True)
    earlier = (
        Window.partitionBy("series_id", "driver")
        .orderBy("season", "round", "real")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        both.withColumn("known", F.last("known", ignorenulls=True).over(earlier))
        .where(~F.col("real"))
        .select(*entries.columns, "known.driver_id", "known.team")
    )


def entrants(cleaned: DataFrame, qualifying: DataFrame, season: int) -> DataFrame:
    """Qualifying drivers of a season with the grid their laps give, and who drove under their
    abbreviation in the series' latest earlier race; driver_id and team are NULL for newcomers."""
    place = F.row_number().over(Window.partitionBy(*RACE).orderBy(F.col("best_lap_ms").asc_nulls_last(), "driver"))
    entries = qualifying.where(F.col("season") == season).select(
        *RACE,
        "driver",
        place.alias("grid_position"),
        group_median_fill("gap_to_pole", RACE).alias("gap_to_pole"),
    )
    return _identified(cleaned, entries)


def _driver_history(cleaned: DataFrame, entries: DataFrame) -> DataFrame:
    """Entries with the driver's form and season points as they stand before the race."""
    results = cleaned.select(
        *RACE,
        "driver_id",
        F.col("finish_position").cast("double").alias("finish"),
        "dnf",
        (F.col("grid_position") - F.col("finish_position")).alias("gain"),
        "points",
        F.lit(True).alias("real"),
    )
    newcomer = F.when(F.col("driver_id").isNull(), F.xxhash64(*RACE, "driver"))
    asked = entries.withColumn("real", F.lit(False)).withColumn("newcomer", newcomer)
    rows = asked.unionByName(results, allowMissingColumns=True).withColumn("number", _number(_WHO, DRIVER_ORDER))
    driver = Window.partitionBy(*_WHO).orderBy("number")
    in_season = Window.partitionBy(*_WHO, "season").orderBy("number")
    last_five = driver.rangeBetween(-5, -1)
    # As in the feature table, the total reads 0 right after a race whose points are missing.
    previous = F.max("points").over(in_season.rangeBetween(-1, -1))
    total = F.sum("points").over(in_season.rangeBetween(Window.unboundedPreceding, -1)).cast("double")
    return rows.select(
        *entries.columns,
        "real",
        ewm(F.collect_list("finish").over(driver.rangeBetween(-100, -1))).alias("weighted_finish_form"),
        F.avg("dnf").over(last_five).alias("dnf_rate_last5"),
        F.avg("gain").over(last_five).alias("avg_position_gain"),
        F.when(previous.isNull(), F.lit(0.0)).otherwise(total).alias("driver_points_before_race"),
    ).where(~F.col("real")).drop("real")


def form_before_race(cleaned: DataFrame, entries: DataFrame) -> DataFrame:
    """The weighted finish form of every ``(race, driver)`` entry as it stands before the race; NULL for newcomers."""
    return _driver_history(cleaned, _identified(cleaned, entries)).select(*RACE, "driver", "weighted_finish_form")


def _team_form(cleaned: DataFrame, entries: DataFrame, races: int = 3) -> DataFrame:
    """Per team and race to forecast, the team's mean finish over its previous races."""
    results = cleaned.groupBy(*TEAM_RACE).agg(F.avg("finish_position").alias("finish")).withColumn("real", F.lit(True))
    asked = entries.select(*TEAM_RACE).distinct().withColumn("real", F.lit(False))
    rows = asked.unionByName(results, allowMissingColumns=True).withColumn("number", _number(TEAM, ("season", "round")))
    form = F.avg("finish").over(Window.partitionBy(*TEAM).orderBy("number").rangeBetween(-races, -1))
    return rows.select(*TEAM_RACE, "real", form.alias("team_performance")).where(~F.col("real")).drop("real")


def race_eve_features(cleaned: DataFrame, qualifying: DataFrame, season: int) -> DataFrame:
    """The base features of every race of a season as they are known on the eve of the race.

    One row per qualifying driver with all features present. Standings compare every driver who
    qualified; newcomers count there with 0 points but have no form, and so no row.
    """
    entries = entrants(cleaned, qualifying, season)
    rows = _driver_history(cleaned, entries).withColumn(
        "driver_standings_pos", group_rank_desc("driver_points_before_race", RACE)
    )
    found = rows.join(_team_form(cleaned, entries), list(TEAM_RACE), "inner").dropna(subset=list(BASE_FEATURES))
    return found.select(*RACE, "driver", "driver_id", "team", *BASE_FEATURES)

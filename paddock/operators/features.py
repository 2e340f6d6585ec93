"""Point-in-time features per driver and race.

Input is the cleaned results table (non-finishers included). A race is (series_id, season,
round), a driver is driver_id and a team is (series_id, team). A driver's rows are ordered by
(season, round) across seasons; every window below has a total order, so features depend only
on the data.

Team features come in two forms. The default reproduces the established team features, which
read rows in driver-major order and let a teammate see a result from the same race; the
`strict_*` forms aggregate to team-and-race first and only look at strictly earlier races.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock import RACE, ROW_KEY
from paddock.operators.windows import (
    group_mean,
    group_median_fill,
    group_rank_desc,
    group_zscore,
    lagged_ewm,
    lagged_mean,
    running_total_before,
)

DRIVER = ("driver_id",)
DRIVER_SEASON = ("driver_id", "season")
TEAM = ("series_id", "team")
TEAM_SEASON = ("series_id", "team", "season")
DRIVER_ORDER = ("season", "round", "series_id")
TEAM_RACE = ("series_id", "team", "season", "round")

# The eight base model features, in their canonical order.
BASE_FEATURES = (
    "grid_position",
    "weighted_finish_form",
    "team_performance",
    "dnf_rate_last5",
    "driver_points_before_race",
    "driver_standings_pos",
    "avg_position_gain",
    "gap_to_pole",
)

# The four extra features that make up the twelve-feature set.
EXTRA_FEATURES = ("gap_to_pole_norm", "driver_target_enc", "team_target_enc", "intra_season_form")

FEATURE_COLUMNS = (
    "series_id",
    "season",
    "round",
    "driver_id",
    "driver",
    "driver_number",
    "driver_name",
    "team",
    "grid_position",
    "finish_position",
    "points",
    "status",
    "event_name",
    "circuit",
    "dnf",
    "position_gain",
    "driver_recent_form",
    "team_performance",
    "dnf_rate_last5",
    "driver_points_before_race",
    "driver_standings_pos",
    "weighted_finish_form",
    "avg_position_gain",
    "driver_vs_field",
    "team_points_before_race",
    "constructor_standings_pos",
    "gap_to_pole",
    "teammate_delta",
    "is_wet_race",
    "air_temp",
)


def _gain() -> Column:
    return F.col("grid_position") - F.col("finish_position")


def _driver_form_columns(df: DataFrame, window: int = 5) -> DataFrame:
    """Adds the race-relative finish and the four lagged driver means."""
    df = df.withColumn("_vs_field", F.col("finish_position") - group_mean("finish_position", RACE))
    return df.select(
        "*",
        lagged_mean("finish_position", DRIVER, DRIVER_ORDER, window).alias("driver_recent_form"),
        lagged_mean("dnf", DRIVER, DRIVER_ORDER, window).alias("dnf_rate_last5"),
        lagged_mean(_gain(), DRIVER, DRIVER_ORDER, window).alias("avg_position_gain"),
        lagged_mean("_vs_field", DRIVER, DRIVER_ORDER, window).alias("driver_vs_field"),
    ).drop("_vs_field")


def driver_form_windows(cleaned: DataFrame, window: int = 5) -> DataFrame:
    """Lagged means over the driver's previous `window` rows of finish, non-finish, position
    gain and finish relative to the race mean; NULL on a driver's first row."""
    out = _driver_form_columns(cleaned, window)
    return out.select(*ROW_KEY, "driver_recent_form", "dnf_rate_last5", "avg_position_gain", "driver_vs_field")


def team_form_reference(value: str = "finish_position", rows: int = 3) -> Column:
    """Mean of the team's previous `rows` rows in (driver, driver_id, season, round) order.

    This is the established team-form feature: a driver's first rows at a team read the last
    rows of the alphabetically previous teammate, later seasons included.
    """
    return lagged_mean(value, TEAM, ("driver", "driver_id", "season", "round"), rows)


def team_performance(cleaned: DataFrame, rows: int = 3) -> DataFrame:
    """Established team form, leak included (see `team_form_reference`)."""
    return cleaned.select(*ROW_KEY, team_form_reference("finish_position", rows).alias("team_performance"))


def _strict_team_columns(cleaned: DataFrame, races: int = 3) -> DataFrame:
    """Per team and race, every leak-free team feature, from one aggregate of the results."""
    per_race = cleaned.groupBy(*TEAM_RACE).agg(
        F.avg("finish_position").alias("_m"), F.coalesce(F.sum("points"), F.lit(0.0)).alias("_p")
    )
    earlier = Window.partitionBy(*TEAM_SEASON).orderBy("round").rowsBetween(Window.unboundedPreceding, -1)
    return per_race.select(
        *TEAM_RACE,
        lagged_mean("_m", TEAM, ("season", "round"), races).alias("team_performance"),
        F.coalesce(F.sum("_p").over(earlier), F.lit(0.0)).alias("team_points_before_race"),
    ).withColumn("constructor_standings_pos", group_rank_desc("team_points_before_race", RACE))


def strict_team_performance(cleaned: DataFrame, races: int = 3) -> DataFrame:
    """Leak-free team form: mean of the team's per-race mean finish over its previous races."""
    return cleaned.join(_strict_team_columns(cleaned, races), list(TEAM_RACE), "left").select(
        *ROW_KEY, "team_performance"
    )


def _standings_columns(df: DataFrame) -> DataFrame:
    pts = running_total_before("points", DRIVER_SEASON, ("round", "series_id"))
    return df.withColumn("driver_points_before_race", pts).withColumn(
        "driver_standings_pos", group_rank_desc("driver_points_before_race", RACE)
    )


def driver_standings(cleaned: DataFrame) -> DataFrame:
    """Season points before each race (0 in the first race, and 0 after a missing result) and
    the standings position that gives within the race."""
    return _standings_columns(cleaned).select(*ROW_KEY, "driver_points_before_race", "driver_standings_pos")


def _constructor_columns(df: DataFrame) -> DataFrame:
    pts = running_total_before("points", TEAM_SEASON, ("round", "driver", "driver_id"))
    return df.withColumn("team_points_before_race", pts).withColumn(
        "constructor_standings_pos", group_rank_desc("team_points_before_race", RACE)
    )


def constructor_standings(cleaned: DataFrame) -> DataFrame:
    """Established constructor standings, leak included: team points over the team's earlier
    rows in (round, driver) order, ranked among the race's driver rows."""
    return _constructor_columns(cleaned).select(*ROW_KEY, "team_points_before_race", "constructor_standings_pos")


def strict_constructor_standings(cleaned: DataFrame) -> DataFrame:
    """Leak-free constructor standings: the team's season points from earlier races only, and
    its rank among the race's teams."""
    return cleaned.join(_strict_team_columns(cleaned), list(TEAM_RACE), "left").select(
        *ROW_KEY, "team_points_before_race", "constructor_standings_pos"
    )


def weighted_finish_form(cleaned: DataFrame, span: float = 5.0) -> DataFrame:
    """Exponentially weighted mean (span 5) of all the driver's earlier finishes."""
    return cleaned.select(
        *ROW_KEY, lagged_ewm("finish_position", DRIVER, DRIVER_ORDER, span).alias("weighted_finish_form")
    )


def _teammate_delta_column(window: int = 5) -> Column:
    return lagged_mean("_team_delta", DRIVER, DRIVER_ORDER, window)


def _with_team_delta(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "_team_delta", F.col("finish_position") - group_mean("finish_position", (*RACE, "team"))
    )


def teammate_delta(cleaned: DataFrame, window: int = 5) -> DataFrame:
    """Mean over the driver's previous races of finish minus the team's mean finish there."""
    return _with_team_delta(cleaned).select(*ROW_KEY, _teammate_delta_column(window).alias("teammate_delta"))


def attach_qualifying(cleaned: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Left join of each row's gap to pole by race and abbreviation (byte-exact match)."""
    q = qualifying.select(*RACE, "driver", "gap_to_pole")
    return cleaned.join(q, [*RACE, "driver"], "left")


def qualifying_gap_fill(cleaned: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Gap to pole, a missing gap filled with the exact median gap of the race's rows."""
    joined = attach_qualifying(cleaned, qualifying)
    return joined.select(*ROW_KEY, group_median_fill("gap_to_pole", RACE).alias("gap_to_pole"))


def approx_gap_median_fill(cleaned: DataFrame, qualifying: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Gap to pole with missing gaps filled by an approximate race median.

    The median is a grouped `percentile_approx` (mergeable sketches, partial on the map side)
    joined back by race, so a very large race is never gathered into one task. Its rank error
    is at most 1/accuracy of the race's gap count.
    """
    joined = attach_qualifying(cleaned, qualifying)
    medians = joined.groupBy(*RACE).agg(F.percentile_approx("gap_to_pole", 0.5, accuracy).alias("_median"))
    return joined.join(medians, list(RACE), "left").select(
        *ROW_KEY, F.coalesce("gap_to_pole", "_median").alias("gap_to_pole")
    )


def feature_table(cleaned: DataFrame, qualifying: DataFrame, weather: DataFrame, strict: bool = False) -> DataFrame:
    """The point-in-time feature table: one row per cleaned result with every feature.

    Windows are grouped by partition key so that Catalyst shares sorts: race (field and
    teammate means, median gap fill), then driver (lagged means, form, standings points),
    then team (team form and points), then race again (standings ranks). With `strict` the
    team features use their leak-free forms.
    """
    w = weather.select(*RACE, "is_wet_race", "air_temp")
    df = attach_qualifying(cleaned, qualifying).join(w, list(RACE), "left")
    df = df.withColumn("gap_to_pole", group_median_fill("gap_to_pole", RACE))
    df = _with_team_delta(df)
    df = _driver_form_columns(df)
    df = df.select(
        "*",
        lagged_ewm("finish_position", DRIVER, DRIVER_ORDER).alias("weighted_finish_form"),
        _teammate_delta_column().alias("teammate_delta"),
        running_total_before("points", DRIVER_SEASON, ("round", "series_id")).alias("driver_points_before_race"),
    ).drop("_team_delta")
    if strict:
        df = df.join(_strict_team_columns(cleaned), list(TEAM_RACE), "left")
    else:
        df = df.select(
            "*",
            team_form_reference().alias("team_performance"),
            running_total_before("points", TEAM_SEASON, ("round", "driver", "driver_id")).alias(
                "team_points_before_race"
            ),
        )
        df = df.withColumn("constructor_standings_pos", group_rank_desc("team_points_before_race", RACE))
    df = df.withColumn("driver_standings_pos", group_rank_desc("driver_points_before_race", RACE))
    df = df.withColumn("position_gain", _gain())
    return df.select(*FEATURE_COLUMNS)


def strict_feature_table(cleaned: DataFrame, qualifying: DataFrame, weather: DataFrame) -> DataFrame:
    """The feature table with every team feature in its leak-free form."""
    return feature_table(cleaned, qualifying, weather, strict=True)


def finish_prior(finishers: DataFrame, before_season: int | None = None) -> Column:
    """Mean finish of the given rows (optionally only seasons before `before_season`).

    One aggregate computes it and the single number is used as a literal, so the rows are
    not re-read wherever the prior appears.
    """
    rows = finishers if before_season is None else finishers.where(F.col("season") < before_season)
    return F.lit(rows.agg(F.avg(F.col("finish_position").cast("double"))).first()[0]).cast("double")


def extended_features(features: DataFrame, strict: bool = False, test_season: int = 2025) -> DataFrame:
    """Extra features on finishers: target encodings of driver and team, race-normalised
    qualifying gap and in-season form, each backed by a global prior where history is empty.

    The default prior averages every season, the holdout season included, and the team
    encoding lets a teammate earlier in the same race count. With `strict` the prior uses
    seasons before `test_season` only and the team encoding uses strictly earlier races.
    """
    finishers = features.where(F.col("dnf") == 0)
    prior = finish_prior(finishers, test_season if strict else None)
    df = finishers.select(
        *ROW_KEY,
        "driver",
        "team",
        "finish_position",
        "gap_to_pole",
    )
    df = df.select(
        "*",
        group_zscore("gap_to_pole", RACE).alias("gap_to_pole_norm"),
        F.coalesce(lagged_mean("finish_position", DRIVER, DRIVER_ORDER, None), prior).alias("driver_target_enc"),
        F.coalesce(
            lagged_mean("finish_position", DRIVER_SEASON, ("round", "series_id"), 3), prior
        ).alias("intra_season_form"),
    )
    if strict:
        per_race = finishers.groupBy(*TEAM_RACE).agg(
            F.sum("finish_position").alias("_s"), F.count(F.lit(1)).alias("_c")
        )
        earlier = Window.partitionBy(*TEAM).orderBy("season", "round").rowsBetween(Window.unboundedPreceding, -1)
        enc = per_race.select(
            *TEAM_RACE, F.try_divide(F.sum("_s").over(earlier).cast("double"), F.sum("_c").over(earlier)).alias("_enc")
        )
        df = df.join(enc, list(TEAM_RACE), "left").withColumn("team_target_enc", F.coalesce("_enc", prior))
    else:
        df = df.withColumn(
            "team_target_enc",
            F.coalesce(lagged_mean("finish_position", TEAM, ("season", "round", "driver", "driver_id"), None), prior),
        )
    return df.select(
        *ROW_KEY, "finish_position", "driver_target_enc", "team_target_enc", "gap_to_pole_norm", "intra_season_form"
    )


def strict_extended_features(features: DataFrame, test_season: int = 2025) -> DataFrame:
    """Leak-free extended features (see `extended_features`)."""
    return extended_features(features, strict=True, test_season=test_season)


def _differs(ref: Column, strict: Column) -> Column:
    both = ref.isNotNull() & strict.isNotNull()
    one = ref.isNull() != strict.isNull()
    far = F.abs(ref - strict) > F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs(strict))
    return one | (both & far)


def leak_audit(features: DataFrame, strict_features: DataFrame, extended: DataFrame, strict_extended: DataFrame) -> DataFrame:
    """Per leak-prone feature, the rows compared and the rows where the two forms disagree."""

    def audit(a: DataFrame, b: DataFrame, names: tuple[str, ...]) -> DataFrame:
        left = a.select(*ROW_KEY, *[F.col(n).cast("double").alias(f"r_{n}") for n in names])
        right = b.select(*ROW_KEY, *[F.col(n).cast("double").alias(f"s_{n}") for n in names])
        joined = left.join(right, list(ROW_KEY), "inner")
        aggs = [F.count(F.lit(1)).alias("rows_compared")]
        aggs += [F.count_if(_differs(F.col(f"r_{n}"), F.col(f"s_{n}"))).alias(n) for n in names]
        counts = joined.agg(*aggs)
        stack = F.array(
            *[F.struct(F.lit(n).alias("feature"), F.col(n).alias("rows_different")) for n in names]
        )
        return counts.select("rows_compared", F.inline(stack)).select("feature", "rows_compared", "rows_different")

    team = audit(features, strict_features, ("team_performance", "team_points_before_race", "constructor_standings_pos"))
    ext = audit(extended, strict_extended, ("driver_target_enc", "team_target_enc", "intra_season_form"))
    return team.unionByName(ext)


def null_audit(features: DataFrame) -> DataFrame:
    """Missing values per column of a table, plus a TOTAL row summing them."""
    names = features.columns
    counts = features.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in names])
    stack = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_count")) for c in names],
        F.struct(F.lit("TOTAL").alias("column_name"), sum((F.col(c).cast("bigint") for c in names), F.lit(0).cast("bigint")).alias("null_count")),
    )
    return counts.select(F.inline(stack))


def race_calendar(features: DataFrame) -> DataFrame:
    """Distinct races per series, numbered from the newest season, rounds ascending."""
    races = features.select(*RACE).distinct()
    ord_ = F.row_number().over(Window.partitionBy("series_id").orderBy(F.col("season").desc(), F.col("round")))
    return races.select(*RACE, ord_.alias("ord"))


def chronological_head(df: DataFrame, n: int = 10) -> DataFrame:
    """The first n rows in race order (season, round, series, driver): a preview of a table."""
    return df.orderBy("season", "round", "series_id", "driver", "driver_id").limit(n)

"""Jobs over a landing folder, one per report or table; each returns a lazy DataFrame.

Every job takes ``(spark, root)`` where ``root`` holds the landing tables
(``race_results``, ``event_schedule``, ``session_loads``, ``session_laps``,
``weather_samples``). Nothing is collected to the Spark driver except small scalars. Jobs that
start from the feature table also take ``stored``, a folder written by `paddock.plans.runs`, and
then read the table from there instead of building it again.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import circuits, cleaning, evaluation, features, profile, race_eve, splits
from paddock.plans import dnf_risk as risk
from paddock.plans import feature_store, model_checks, models, reports, stacking, trials, tuning
from paddock.plans.inputs import RaceData
from paddock.session import lasting_path, scratch_path
from paddock.sources import incremental, landing
from paddock.sources.tables import table_path, write_table
from paddock.streaming import qualifying as qualifying_stream
from paddock.streaming import results as results_stream
from paddock.streaming import weather as weather_stream


def collect_results(spark: SparkSession, root: str) -> DataFrame:
    """Raw results table: latest export of each driver-race from usable sessions, with schedule names."""
    return RaceData(spark, root).raw_results


def collect_qualifying(spark: SparkSession, root: str) -> DataFrame:
    """Best qualifying lap per race and driver and its gap to pole in seconds."""
    return RaceData(spark, root).qualifying


def collect_weather(spark: SparkSession, root: str) -> DataFrame:
    """Per race: any rain recorded, and the mean air temperature of the race session."""
    return RaceData(spark, root).weather


def clean_results(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned results: renamed columns, non-finish flag, filled positions, no non-starters."""
    return RaceData(spark, root).cleaned


def rejected_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that never loaded, with how many rows each landing table holds for them."""
    t = RaceData(spark, root).tables
    return landing.rejected_sessions(t.session_loads, t.race_results, t.session_laps, t.weather_samples)


def validate_results(spark: SparkSession, root: str) -> DataFrame:
    """race_results rows kept out of the results table, each with the first reason."""
    t = RaceData(spark, root).tables
    return landing.validate_results(t.race_results, t.event_schedule, t.session_loads)


def dnf_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, non-finishes, their percentage and the finisher rows that remain."""
    return cleaning.dnf_summary(RaceData(spark, root).cleaned)


def driver_form_windows(spark: SparkSession, root: str) -> DataFrame:
    """Lagged five-race means of finish, non-finish, gain and finish against the field."""
    return features.driver_form_windows(RaceData(spark, root).cleaned)


def team_performance(spark: SparkSession, root: str) -> DataFrame:
    """Established team form (three preceding team rows in driver-major order)."""
    return features.team_performance(RaceData(spark, root).cleaned)


def strict_team_performance(spark: SparkSession, root: str) -> DataFrame:
    """Leak-free team form over the team's three previous races."""
    return features.strict_team_performance(RaceData(spark, root).cleaned)


def driver_standings(spark: SparkSession, root: str) -> DataFrame:
    """Season points before each race and the standings position they give."""
    return features.driver_standings(RaceData(spark, root).cleaned)


def constructor_standings(spark: SparkSession, root: str) -> DataFrame:
    """Established constructor points before each row and their rank in the race."""
    return features.constructor_standings(RaceData(spark, root).cleaned)


def strict_constructor_standings(spark: SparkSession, root: str) -> DataFrame:
    """Leak-free constructor points from earlier races and the rank among teams."""
    return features.strict_constructor_standings(RaceData(spark, root).cleaned)


def weighted_finish_form(spark: SparkSession, root: str) -> DataFrame:
    """Exponentially weighted mean (span 5) of each driver's earlier finishes."""
    return features.weighted_finish_form(RaceData(spark, root).cleaned)


def teammate_delta(spark: SparkSession, root: str) -> DataFrame:
    """Mean over five races of finish minus the team's mean finish in the race."""
    return features.teammate_delta(RaceData(spark, root).cleaned)


def qualifying_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Gap to pole per result, a missing gap filled with the race's exact median."""
    d = RaceData(spark, root)
    return features.qualifying_gap_fill(d.cleaned, d.qualifying)


def approx_gap_median_fill(spark: SparkSession, root: str) -> DataFrame:
    """Gap to pole with missing gaps filled by an approximate race median (sketch)."""
    d = RaceData(spark, root)
    return features.approx_gap_median_fill(d.cleaned, d.qualifying)


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The point-in-time feature table."""
    return RaceData(spark, root).features


def strict_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The feature table with every team feature in its leak-free form."""
    return RaceData(spark, root).strict_features


def null_audit(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Missing values per feature-table column and in total."""
    return features.null_audit(RaceData(spark, root, stored=stored).features)


def extended_features(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Prior-backed target encodings, normalised gap and in-season form on finishers."""
    return RaceData(spark, root, stored=stored).extended


def strict_extended_features(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Extended features with a training-season prior and earlier-race team encoding."""
    return RaceData(spark, root, stored=stored).strict_extended


def leak_audit(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Rows on which each leak-prone feature differs between its two forms."""
    d = RaceData(spark, root, reuse={"cleaned", "qualifying", "weather", "features"}, stored=stored)
    return features.leak_audit(d.features, d.strict_features, d.extended, d.strict_extended)


def race_calendar(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Races of the feature table per series, newest season first."""
    return features.race_calendar(RaceData(spark, root, stored=stored).features)


def chronological_head(spark: SparkSession, root: str, n: int = 10, stored: str | None = None) -> DataFrame:
    """A preview of the feature table: its first rows in race order."""
    return features.chronological_head(RaceData(spark, root, stored=stored).features, n)


def circuit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per circuit: races held, result rows, non-finish rate, positions gained and wet-race share."""
    d = RaceData(spark, root)
    return circuits.circuit_summary(d.cleaned, d.tables.event_schedule, d.tables.circuits, d.weather)


def training_frame(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Finishers with complete base features, tagged with split, stage and weight."""
    return RaceData(spark, root, stored=stored).training.select(*splits.TRAINING_COLUMNS)


def contiguous_folds(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Five contiguous, chronological cross-validation folds of the training rows."""
    return splits.contiguous_folds(RaceData(spark, root, reuse={"training"}, stored=stored).training)


def baseline_mae(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Holdout MAE of grid position and of weighted form used as predictions."""
    return evaluation.baseline_mae(RaceData(spark, root, stored=stored).training)


def _ranked_fixed(d: RaceData) -> DataFrame:
    """Holdout rows scored by the fixed grid-and-form scorer and ranked per race."""
    return evaluation.scored_test_rows(d.training)


def rank_within_race(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Fixed-scorer scores of holdout rows and the positions they give within each race."""
    ranked = _ranked_fixed(RaceData(spark, root, stored=stored))
    return ranked.select("series_id", "season", "round", "driver_id", "score", "predicted_position")


def prediction_errors(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Actual finish, ranked prediction and errors per holdout row."""
    return evaluation.prediction_errors(_ranked_fixed(RaceData(spark, root, stored=stored)))


def error_stats(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """MAE of raw scores and mean and population std of ranked errors."""
    return evaluation.error_stats(_ranked_fixed(RaceData(spark, root, stored=stored)))


def race_mae(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """MAE of ranked predictions per race."""
    return evaluation.race_mae(_ranked_fixed(RaceData(spark, root, stored=stored)))


def best_worst_races(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """The five best and five worst predicted races."""
    return evaluation.best_worst_races(evaluation.race_mae(_ranked_fixed(RaceData(spark, root, stored=stored))))


def error_histogram(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Ranked prediction errors in thirty equal-width bins."""
    return evaluation.error_histogram(_ranked_fixed(RaceData(spark, root, reuse={"training"}, stored=stored)))


def race_predictability(spark: SparkSession, root: str) -> DataFrame:
    """Which 2025 races pre-race form predicts best: race errors of the fixed scorer, ranked."""
    d = RaceData(spark, root)
    return evaluation.race_predictability(d.cleaned, features.weighted_finish_form(d.cleaned))


def default_race(features_df: DataFrame) -> tuple[int, int, int]:
    """The race a report shows when none is chosen: the first round of the newest season of the lowest series."""
    row = features.race_calendar(features_df).orderBy("series_id", "ord").select(
        "series_id", "season", "round"
    ).first()
    if row is None:
        return (0, 0, 0)
    return (row["series_id"], row["season"], row["round"])


def race_slice(spark: SparkSession, root: str, race: tuple[int, int, int] | None = None,
               stored: str | None = None) -> DataFrame:
    """One race's finishers with complete features and a display label (default: first calendar race)."""
    d = RaceData(spark, root, stored=stored)
    series_id, season, round_ = race or default_race(d.features)
    return evaluation.race_slice(d.features, series_id, season, round_)


def finish_histogram(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Finish positions in twenty equal-width bins with the mean finish."""
    return evaluation.finish_histogram(RaceData(spark, root, stored=stored).features)


def finish_density(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Gaussian kernel density of finish positions on a 200-point grid."""
    return profile.finish_density(RaceData(spark, root, stored=stored).features)


def correlation_matrix(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Pairwise-complete correlations of the base features and the label."""
    return profile.correlation_matrix(RaceData(spark, root, stored=stored).features)


def target_correlation(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Each base feature's correlation with finish position, ascending."""
    return profile.target_correlation(RaceData(spark, root, stored=stored).features)


def grid_finish_trend(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Least-squares line of finish on grid, sampled at 100 grid values."""
    return profile.grid_finish_trend(RaceData(spark, root, stored=stored).features)


def linear_model(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Weighted least-squares coefficients and holdout MAE."""
    return models.linear_model(RaceData(spark, root, reuse={"training"}, stored=stored).training)


def random_forest(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Random forest (100 trees, depth 6) train and holdout MAE."""
    return models.single_model(RaceData(spark, root, reuse={"training"}, stored=stored).training, "random_forest")


def boost_fast(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Fast booster (50 rounds, depth 2) train and holdout MAE."""
    return models.single_model(RaceData(spark, root, reuse={"training"}, stored=stored).training, "boost_fast")


def boost_slow(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Slow booster (500 rounds, depth 3, rate 0.01) train and holdout MAE."""
    return models.single_model(RaceData(spark, root, reuse={"training"}, stored=stored).training, "boost_slow")


def boost_deep(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Deep booster (200 rounds, depth 4) train and holdout MAE."""
    return models.single_model(RaceData(spark, root, reuse={"training"}, stored=stored).training, "boost_deep")


def ridge_meta(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Ridge coefficients on grid and form as fixed base predictions (validation season)."""
    return models.ridge_meta(RaceData(spark, root, reuse={"training"}, stored=stored).training)


def model_suite(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Holdout MAE of the five base learners and the grid baseline."""
    return models.model_suite(RaceData(spark, root, reuse={"training"}, stored=stored).training)


def model_leaderboard(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Models ranked by holdout MAE with the change against the grid baseline."""
    return models.model_leaderboard(models.model_suite(RaceData(spark, root, reuse={"training"}, stored=stored).training))


def feature_importance(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Random-forest feature importances, summing to one."""
    return models.feature_importance(RaceData(spark, root, reuse={"training"}, stored=stored).training)


def learning_curve(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Training RMSE of the deep booster after each round."""
    return models.learning_curve(RaceData(spark, root, reuse={"training"}, stored=stored).training)


def predict_race(spark: SparkSession, root: str, model: str = "linear_model",
                 race: tuple[int, int, int] | None = None, stored: str | None = None) -> DataFrame:
    """One race's finishers scored by a learner fitted on the training seasons, ranked."""
    d = RaceData(spark, root, reuse={"features", "training"}, stored=stored)
    series_id, season, round_ = race or default_race(d.features)
    pick = (F.col("series_id") == series_id) & (F.col("season") == season) & (F.col("round") == round_)
    race_rows = d.training.where(pick)
    return models.predict_race(d.training, race_rows, model)


def forecast_races(spark: SparkSession, root: str, model: str = "random_forest", season: int = 2025,
                   stored: str | None = None) -> DataFrame:
    """The finishing order to expect in every race of a season on its eve, races without results included."""
    d = RaceData(spark, root, reuse={"cleaned", "qualifying", "strict_features"}, stored=stored)
    entries = race_eve.race_eve_features(d.cleaned, d.qualifying, season)
    return models.forecast_races(splits.training_frame(d.strict_features, test_season=season), entries, model)


def stack_holdout(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """MAE per base and stack of the eight-feature two-stage stack."""
    return stacking.stack_holdout(RaceData(spark, root, reuse={"training"}, stored=stored).training)


def stack_delta_rank(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Positions-gained stack turned into ranked finishes per holdout row."""
    return stacking.stack_delta_rank(RaceData(spark, root, reuse={"features", "twelve"}, stored=stored).twelve)


def race_reports(spark: SparkSession, root: str, out: str | None = None, stored: str | None = None) -> DataFrame:
    """A report for every holdout race on the positions-gained stack, written to ``out`` and read from there."""
    d = RaceData(spark, root, reuse={"features", "twelve"}, stored=stored)
    path = out or scratch_path(spark, "race_reports")
    write_table(evaluation.race_reports(stacking.stack_delta_rank(d.twelve), d.features), path)
    columns = ("race_label", "n", "model_mae", "grid_mae", "predicted_order", "actual_order", "podium_hits", "biggest_miss")
    return spark.read.parquet(path).select("series_id", "season", "round", *columns)


def season_backtest(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Error of every base learner in 2023, 2024 and 2025, each time fitted on the three seasons before."""
    return model_checks.season_backtest(RaceData(spark, root, reuse={"strict_features"}, stored=stored).strict_features)


def model_blind_spots(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Holdout error of every base learner for rookies, wet races and single circuits."""
    d = RaceData(spark, root, reuse={"cleaned", "features", "training"}, stored=stored)
    return model_checks.model_blind_spots(d.training, d.features, d.cleaned)


def dnf_risk(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Every 2025 entrant's chance of not finishing."""
    return risk.dnf_risk(RaceData(spark, root, reuse={"strict_features"}, stored=stored).strict_features)


def upsert_results(spark: SparkSession, root: str) -> DataFrame:
    """Merge the exports batch by batch into stored results under the shared checkpoint folder."""
    return incremental.upsert_results(spark, RaceData(spark, root).tables, scratch_path(spark, "upsert_results"))


def resume_collection(spark: SparkSession, root: str) -> DataFrame:
    """Land results, qualifying and weather in slices of sessions, stopping after every second slice and
    restarting until nothing is pending; returns the landed results."""
    state = scratch_path(spark, "resume_collection")
    while incremental.ResumableCollection(spark, RaceData(spark, root).tables, state).run(most_slices=2):
        pass
    return incremental.ResumableCollection(spark, RaceData(spark, root).tables, state).read("results")


def _streamed_results(spark: SparkSession, root: str, name: str) -> str:
    t = RaceData(spark, root).tables
    folder = scratch_path(spark, name)
    results_stream.run_results_stream(
        spark, table_path(root, "race_results"), t.event_schedule, t.session_loads, f"{folder}/exports", f"{folder}/checkpoint"
    )
    return f"{folder}/exports"


def stream_results_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the exports into a stored table; returns the cleaned results that they add up to."""
    return results_stream.read_cleaned(spark, _streamed_results(spark, root, "stream_results"))


def live_standings_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the exports into a stored table; returns the driver standings per series and season."""
    return results_stream.read_standings(spark, _streamed_results(spark, root, "live_standings"))


def stream_weather_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Stream the weather samples into a stored table; returns the weather of each race."""
    folder = scratch_path(spark, "stream_weather")
    loads = RaceData(spark, root).tables.session_loads
    weather_stream.run_weather_stream(
        spark, table_path(root, "weather_samples"), loads, f"{folder}/samples", f"{folder}/checkpoint"
    )
    return weather_stream.read_weather(spark, f"{folder}/samples")


def live_race_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Stream the qualifying laps into a stored table; returns grid place and estimated finish after every lap."""
    d = RaceData(spark, root)
    folder = scratch_path(spark, "live_estimates")
    qualifying_stream.run_laps_stream(
        spark, table_path(root, "session_laps"), d.tables.session_loads, f"{folder}/laps", f"{folder}/checkpoint"
    )
    return qualifying_stream.read_estimates(spark, f"{folder}/laps", d.cleaned)


def feature_store_read(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """All feature-table reports in one long table, made from a stored feature table alone.

    Without ``stored`` the feature table is first built and written, partitioned by season.
    """
    if stored is None:
        stored = scratch_path(spark, "feature_store")
        write_table(RaceData(spark, root).features, f"{stored}/features")
    d = RaceData(spark, root, reuse={"training"}, stored=stored)
    return reports.feature_reports(d.features, d.training)


def refresh_features(spark: SparkSession, root: str, since: datetime = datetime(2025, 9, 7, tzinfo=timezone.utc)) -> DataFrame:
    """Store the feature table as it was at ``since``, bring it up to date and list every row that changed."""
    tables = RaceData(spark, root).tables
    path = f"{scratch_path(spark, 'refreshed')}/features"
    feature_store.store_features(tables, path, since)
    return feature_store.refresh_features(tables, path, since)


def feature_trials(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """What each feature, added to the linear model in turn, does to the holdout error and the row count."""
    return trials.feature_trials(RaceData(spark, root, stored=stored).features)


def leak_impact(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Holdout error of each base learner on the established features and on their leak-free forms."""
    d = RaceData(spark, root, reuse={"cleaned", "qualifying", "weather", "features", "strict_features"}, stored=stored)
    strict = splits.twelve_feature_frame(splits.training_frame(d.strict_features), d.strict_extended)
    return trials.leak_impact(splits.twelve_feature_frame(d.training, d.extended), strict)


def _grid(spark: SparkSession, root: str, search: str | None, stored: str | None, most_fits: int | None) -> DataFrame:
    training = RaceData(spark, root, reuse={"training"}, stored=stored).training
    folds = splits.contiguous_folds(training)
    return tuning.grid_search_cv(training, folds, search or lasting_path(spark, "grid_search"), most_fits=most_fits)


def grid_search_cv(spark: SparkSession, root: str, search: str | None = None, stored: str | None = None,
                   most_fits: int | None = None) -> DataFrame:
    """Cross-validated error of all 1,500 grid candidates of the four tree learners.

    This is by far the longest job. Finished fits are stored under ``search`` (by default in the shared
    checkpoint folder), so a stopped run goes on when it is called again; ``most_fits`` ends it early.
    """
    return _grid(spark, root, search, stored, most_fits)


def tune_hyperparameters(spark: SparkSession, root: str, out: str | None = None, search: str | None = None,
                         stored: str | None = None) -> DataFrame:
    """The whole tuning run: finish the grid search, write its report as CSV to ``out`` and return it."""
    grid = _grid(spark, root, search, stored, None)
    return tuning.write_report(grid, out or scratch_path(spark, "tuning_results"))


def tuning_report(spark: SparkSession, root: str, search: str | None = None, stored: str | None = None) -> DataFrame:
    """Per model and parameter, the values tried and the best candidate's value and error.

    This and the next four reports show the stored grid search as far as it has come and fit nothing
    themselves; errors are null until `grid_search_cv` has scored a model's candidates.
    """
    return tuning.tuning_report(_grid(spark, root, search, stored, 0))


def cv_summary(spark: SparkSession, root: str, search: str | None = None, stored: str | None = None) -> DataFrame:
    """Best, mean and worst error per model of the stored grid search."""
    return tuning.cv_summary(_grid(spark, root, search, stored, 0))


def metrics_long(spark: SparkSession, root: str, search: str | None = None, stored: str | None = None) -> DataFrame:
    """`cv_summary` as one row per model and metric."""
    return tuning.metrics_long(cv_summary(spark, root, search, stored))


def best_tuned_model(spark: SparkSession, root: str, search: str | None = None, stored: str | None = None) -> DataFrame:
    """Models of the stored grid search by their best error, with the winner."""
    return tuning.best_tuned_model(tuning_report(spark, root, search, stored))


def tuned_param_lookup(spark: SparkSession, root: str, model: str = "random_forest", search: str | None = None,
                       stored: str | None = None) -> DataFrame:
    """One model's parameters with the values tried and the best ones."""
    return tuning.tuned_param_lookup(tuning_report(spark, root, search, stored), model)


def _twelve(spark: SparkSession, root: str, stored: str | None) -> RaceData:
    return RaceData(spark, root, reuse={"features", "training", "twelve"}, stored=stored)


def _trials(d: RaceData, search: str | None, trials: int, most_fits: int | None = None) -> DataFrame:
    path = search or lasting_path(d.spark, "holdout_search")
    return tuning.holdout_search(d.twelve, stacking.TWELVE_FEATURES, path, trials=trials, most_fits=most_fits)


def holdout_search(spark: SparkSession, root: str, search: str | None = None, stored: str | None = None,
                   trials: int = 150, most_fits: int | None = None) -> DataFrame:
    """Validation error of seeded random trials of the two fast boosters; stored and continued like the grid search."""
    return _trials(_twelve(spark, root, stored), search, trials, most_fits)


def stack_tuned(spark: SparkSession, root: str, search: str | None = None, stored: str | None = None,
                trials: int = 150) -> DataFrame:
    """MAE per base and stack on twelve features, with the parameters of the best stored trials.

    Trials that the store lacks are fitted first.
    """
    d = _twelve(spark, root, stored)
    return stacking.stack_tuned(d.twelve, tuning.best_trials(_trials(d, search, trials)))


def train_report(spark: SparkSession, root: str, search: str | None = None, stored: str | None = None,
                 trials: int = 150) -> DataFrame:
    """The whole training run: holdout MAE of baselines, single models and the three stacks."""
    d = _twelve(spark, root, stored)
    return reports.train_report(d.training, d.twelve, tuning.best_trials(_trials(d, search, trials)))

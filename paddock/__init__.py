"""Point-in-time features, rank prediction and model evaluation for repeated ranked contests.

Contests are race weekends of many independent racing series. The library lands raw session
exports, cleans them, builds lagged per-driver and per-team features with window functions,
fits and stacks Spark ML regressors on time-based splits, turns scores into per-race rankings
and reports errors, correlations and feature importances. Every operator is a function from
DataFrames to a DataFrame, so Catalyst plans each job end to end.
"""

RACE = ("series_id", "season", "round")
ROW_KEY = ("series_id", "season", "round", "driver_id")

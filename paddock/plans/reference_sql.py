"""Reference SQL of the jobs, for checking them against an independent engine.

Each job with a closed-form answer has a ``.sql`` file beside its code that reads the landing
tables or other jobs by name. `reference_sql` stitches a job's file and those of the jobs it
reads into one statement of common table expressions, runnable in any SQL engine that has the
landing tables as views (the tests use DuckDB).
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent.parent
_FOLDERS = ("sources", "operators", "plans", "streaming")

# The jobs and intermediate relations each SQL file reads, besides the landing tables.
DEPENDS: dict[str, tuple[str, ...]] = {
    "collect_results": (),
    "collect_qualifying": (),
    "collect_weather": (),
    "rejected_sessions": (),
    "validate_results": (),
    "clean_results": ("collect_results",),
    "dnf_summary": ("clean_results",),
    "driver_form_windows": ("clean_results",),
    "team_performance": ("clean_results",),
    "driver_standings": ("clean_results",),
    "constructor_standings": ("clean_results",),
    "weighted_finish_form": ("clean_results",),
    "teammate_delta": ("clean_results",),
    "qualifying_gap_fill": ("clean_results", "collect_qualifying"),
    "strict_team_performance": ("clean_results",),
    "strict_constructor_standings": ("clean_results",),
    "feature_table": (
        "clean_results",
        "driver_form_windows",
        "team_performance",
        "driver_standings",
        "constructor_standings",
        "weighted_finish_form",
        "teammate_delta",
        "qualifying_gap_fill",
        "collect_weather",
    ),
    "strict_feature_table": (
        "clean_results",
        "driver_form_windows",
        "strict_team_performance",
        "driver_standings",
        "strict_constructor_standings",
        "weighted_finish_form",
        "teammate_delta",
        "qualifying_gap_fill",
        "collect_weather",
    ),
    "null_audit": ("feature_table",),
    "extended_features": ("feature_table",),
    "strict_extended_features": ("feature_table",),
    "leak_audit": ("feature_table", "strict_feature_table", "extended_features", "strict_extended_features"),
    "race_calendar": ("feature_table",),
    "training_rows": ("feature_table",),
    "training_frame": ("training_rows",),
    "contiguous_folds": ("training_rows",),
    "baseline_mae": ("training_rows",),
    "ranked_test_rows": ("training_rows",),
    "rank_within_race": ("ranked_test_rows",),
    "prediction_errors": ("ranked_test_rows",),
    "error_stats": ("ranked_test_rows",),
    "race_mae": ("ranked_test_rows",),
    "best_worst_races": ("race_mae",),
    "error_histogram": ("ranked_test_rows",),
    "race_predictability": ("clean_results", "weighted_finish_form"),
    "race_slice": ("feature_table",),
    "finish_histogram": ("feature_table",),
    "finish_density": ("feature_table",),
    "correlation_matrix": ("feature_table",),
    "target_correlation": ("correlation_matrix",),
    "grid_finish_trend": ("feature_table",),
    "chronological_head": ("feature_table",),
    "circuit_summary": ("clean_results", "collect_weather"),
    "feature_store_read": (
        "null_audit",
        "race_calendar",
        "finish_histogram",
        "finish_density",
        "correlation_matrix",
        "target_correlation",
        "grid_finish_trend",
        "baseline_mae",
        "error_stats",
        "error_histogram",
        "race_mae",
    ),
    "upsert_results": ("collect_results",),
    "resume_collection": ("collect_results",),
    "stream_results_ingest": ("clean_results",),
    "stream_weather_rollup": ("collect_weather",),
    "live_standings_stream": ("clean_results",),
    "live_race_estimates": ("clean_results",),
}


@cache
def sql_file(name: str) -> str:
    """The text of one job's SQL file, without its leading comment lines."""
    for folder in _FOLDERS:
        path = _PACKAGE / folder / f"{name}.sql"
        if path.exists():
            lines = path.read_text().splitlines()
            return "\n".join(line for line in lines if not line.startswith("--")).strip()
    raise KeyError(name)


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDS[name]:
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def reference_sql(name: str) -> str:
    """One statement computing job `name` from the landing tables."""
    steps = _order(name, [])
    ctes = ",\n".join(f"{step} AS (\n{sql_file(step)}\n)" for step in steps[:-1])
    body = sql_file(name)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result" if ctes else body


def reference_queries() -> dict[str, str]:
    """Reference SQL of every job that has one, by job name."""
    internal = {"training_rows", "ranked_test_rows"}
    return {name: reference_sql(name) for name in DEPENDS if name not in internal}

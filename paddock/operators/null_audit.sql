-- Missing values per column of the feature table, and their total.
WITH c AS (
  SELECT
    count(*) FILTER (WHERE "series_id" IS NULL) AS "series_id",
    count(*) FILTER (WHERE "season" IS NULL) AS "season",
    count(*) FILTER (WHERE "round" IS NULL) AS "round",
    count(*) FILTER (WHERE "driver_id" IS NULL) AS "driver_id",
    count(*) FILTER (WHERE "driver" IS NULL) AS "driver",
    count(*) FILTER (WHERE "driver_number" IS NULL) AS "driver_number",
    count(*) FILTER (WHERE "driver_name" IS NULL) AS "driver_name",
    count(*) FILTER (WHERE "team" IS NULL) AS "team",
    count(*) FILTER (WHERE "grid_position" IS NULL) AS "grid_position",
    count(*) FILTER (WHERE "finish_position" IS NULL) AS "finish_position",
    count(*) FILTER (WHERE "points" IS NULL) AS "points",
    count(*) FILTER (WHERE "status" IS NULL) AS "status",
    count(*) FILTER (WHERE "event_name" IS NULL) AS "event_name",
    count(*) FILTER (WHERE "circuit" IS NULL) AS "circuit",
    count(*) FILTER (WHERE "dnf" IS NULL) AS "dnf",
    count(*) FILTER (WHERE "position_gain" IS NULL) AS "position_gain",
    count(*) FILTER (WHERE "driver_recent_form" IS NULL) AS "driver_recent_form",
    count(*) FILTER (WHERE "team_performance" IS NULL) AS "team_performance",
    count(*) FILTER (WHERE "dnf_rate_last5" IS NULL) AS "dnf_rate_last5",
    count(*) FILTER (WHERE "driver_points_before_race" IS NULL) AS "driver_points_before_race",
    count(*) FILTER (WHERE "driver_standings_pos" IS NULL) AS "driver_standings_pos",
    count(*) FILTER (WHERE "weighted_finish_form" IS NULL) AS "weighted_finish_form",
    count(*) FILTER (WHERE "avg_position_gain" IS NULL) AS "avg_position_gain",
    count(*) FILTER (WHERE "driver_vs_field" IS NULL) AS "driver_vs_field",
    count(*) FILTER (WHERE "team_points_before_race" IS NULL) AS "team_points_before_race",
    count(*) FILTER (WHERE "constructor_standings_pos" IS NULL) AS "constructor_standings_pos",
    count(*) FILTER (WHERE "gap_to_pole" IS NULL) AS "gap_to_pole",
    count(*) FILTER (WHERE "teammate_delta" IS NULL) AS "teammate_delta",
    count(*) FILTER (WHERE "is_wet_race" IS NULL) AS "is_wet_race",
    count(*) FILTER (WHERE "air_temp" IS NULL) AS "air_temp"
  FROM feature_table
)
SELECT 'series_id' AS column_name, "series_id"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'season' AS column_name, "season"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'round' AS column_name, "round"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'driver_id' AS column_name, "driver_id"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'driver' AS column_name, "driver"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'driver_number' AS column_name, "driver_number"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'driver_name' AS column_name, "driver_name"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'team' AS column_name, "team"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'grid_position' AS column_name, "grid_position"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'finish_position' AS column_name, "finish_position"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'points' AS column_name, "points"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'status' AS column_name, "status"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'event_name' AS column_name, "event_name"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'circuit' AS column_name, "circuit"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'dnf' AS column_name, "dnf"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'position_gain' AS column_name, "position_gain"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'driver_recent_form' AS column_name, "driver_recent_form"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'team_performance' AS column_name, "team_performance"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'dnf_rate_last5' AS column_name, "dnf_rate_last5"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'driver_points_before_race' AS column_name, "driver_points_before_race"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'driver_standings_pos' AS column_name, "driver_standings_pos"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'weighted_finish_form' AS column_name, "weighted_finish_form"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'avg_position_gain' AS column_name, "avg_position_gain"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'driver_vs_field' AS column_name, "driver_vs_field"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'team_points_before_race' AS column_name, "team_points_before_race"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'constructor_standings_pos' AS column_name, "constructor_standings_pos"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'gap_to_pole' AS column_name, "gap_to_pole"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'teammate_delta' AS column_name, "teammate_delta"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'is_wet_race' AS column_name, "is_wet_race"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'air_temp' AS column_name, "air_temp"::BIGINT AS null_count FROM c
UNION ALL
SELECT 'TOTAL', ("series_id" + "season" + "round" + "driver_id" + "driver" + "driver_number" + "driver_name" + "team" + "grid_position" + "finish_position" + "points" + "status" + "event_name" + "circuit" + "dnf" + "position_gain" + "driver_recent_form" + "team_performance" + "dnf_rate_last5" + "driver_points_before_race" + "driver_standings_pos" + "weighted_finish_form" + "avg_position_gain" + "driver_vs_field" + "team_points_before_race" + "constructor_standings_pos" + "gap_to_pole" + "teammate_delta" + "is_wet_race" + "air_temp")::BIGINT FROM c

-- Finishers with label and all eight base features, tagged with split, stage and season weight,
-- carrying the driver abbreviation and team used to break ties.
SELECT series_id, season, "round", driver_id, grid_position, weighted_finish_form, team_performance,
  dnf_rate_last5, driver_points_before_race, driver_standings_pos, avg_position_gain, gap_to_pole,
  finish_position,
  CASE WHEN season < 2025 THEN 'train' WHEN season = 2025 THEN 'test' END AS split,
  CASE WHEN season <= 2023 THEN 'inner' WHEN season = 2024 THEN 'validation'
       WHEN season = 2025 THEN 'test' END AS stage,
  CASE season WHEN 2022 THEN 0.2 WHEN 2023 THEN 0.5 WHEN 2024 THEN 1.0 END::DOUBLE AS weight,
  driver, team
FROM feature_table
WHERE dnf = 0 AND finish_position IS NOT NULL AND grid_position IS NOT NULL
  AND weighted_finish_form IS NOT NULL AND team_performance IS NOT NULL AND dnf_rate_last5 IS NOT NULL
  AND driver_points_before_race IS NOT NULL AND driver_standings_pos IS NOT NULL
  AND avg_position_gain IS NOT NULL AND gap_to_pole IS NOT NULL

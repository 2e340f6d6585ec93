-- Finishers with complete features of the latest race of the lowest series, with a race label.
WITH pick AS (
  SELECT series_id, season, "round" FROM feature_table
  ORDER BY series_id, season DESC, "round" LIMIT 1
)
SELECT f.series_id, f.season, f."round", f.driver_id, f.driver, f.team, f.grid_position, f.finish_position,
  coalesce(f.event_name, f.circuit, 'Round ' || CAST(f."round" AS VARCHAR)) AS race_label
FROM feature_table f JOIN pick USING (series_id, season, "round")
WHERE f.dnf = 0 AND f.finish_position IS NOT NULL AND f.grid_position IS NOT NULL
  AND f.weighted_finish_form IS NOT NULL AND f.team_performance IS NOT NULL AND f.dnf_rate_last5 IS NOT NULL
  AND f.driver_points_before_race IS NOT NULL AND f.driver_standings_pos IS NOT NULL
  AND f.avg_position_gain IS NOT NULL AND f.gap_to_pole IS NOT NULL

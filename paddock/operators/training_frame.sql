-- The training frame: finishers with complete base features, split, stage and weight.
SELECT series_id, season, "round", driver_id, grid_position, weighted_finish_form, team_performance,
  dnf_rate_last5, driver_points_before_race, driver_standings_pos, avg_position_gain, gap_to_pole,
  finish_position, split, stage, weight
FROM training_rows

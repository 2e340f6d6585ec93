-- The point-in-time feature table assembled from the per-feature queries.
SELECT c.series_id, c.season, c."round", c.driver_id, c.driver, c.driver_number, c.driver_name, c.team,
  c.grid_position, c.finish_position, c.points, c.status, c.event_name, c.circuit, c.dnf,
  c.grid_position - c.finish_position AS position_gain,
  f.driver_recent_form, t.team_performance, f.dnf_rate_last5,
  s.driver_points_before_race, s.driver_standings_pos, w.weighted_finish_form,
  f.avg_position_gain, f.driver_vs_field, k.team_points_before_race, k.constructor_standings_pos,
  g.gap_to_pole, d.teammate_delta, x.is_wet_race, x.air_temp
FROM clean_results c
JOIN driver_form_windows f USING (series_id, season, "round", driver_id)
JOIN team_performance t USING (series_id, season, "round", driver_id)
JOIN driver_standings s USING (series_id, season, "round", driver_id)
JOIN constructor_standings k USING (series_id, season, "round", driver_id)
JOIN weighted_finish_form w USING (series_id, season, "round", driver_id)
JOIN teammate_delta d USING (series_id, season, "round", driver_id)
JOIN qualifying_gap_fill g USING (series_id, season, "round", driver_id)
LEFT JOIN collect_weather x USING (series_id, season, "round")

-- The stored raw table after merging every batch: the raw results table without q1, q2, q3.
SELECT series_id, season, "round", driver_id, driver_number, abbreviation, full_name, team_name,
  grid_position, position, points, status, event_name, circuit_name
FROM collect_results

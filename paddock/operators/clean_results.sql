-- Cleaned results from the raw results table (collect_results).
SELECT series_id, season, "round", abbreviation AS driver, driver_id, driver_number,
  full_name AS driver_name, team_name AS team,
  CAST(trunc(coalesce(grid_position, 20)) AS INTEGER) AS grid_position,
  CAST(trunc(coalesce(position, 20)) AS INTEGER) AS finish_position,
  points, status, event_name, circuit_name AS circuit,
  CASE WHEN status IN ('Finished', 'Lapped', '+1 Lap', '+2 Laps', '+3 Laps', '+4 Laps', '+5 Laps')
    THEN 0 ELSE 1 END AS dnf
FROM collect_results
WHERE status IS NULL OR status <> 'Did not start'

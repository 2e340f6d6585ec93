-- Established team form: mean finish of the team's three previous rows in driver-major order.
SELECT series_id, season, "round", driver_id,
  avg(finish_position) OVER (PARTITION BY series_id, team ORDER BY driver, driver_id, season, "round"
                             ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS team_performance
FROM clean_results

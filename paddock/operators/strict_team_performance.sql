-- Leak-free team form: mean of the team's per-race mean finish over its three previous races.
WITH tr AS (
  SELECT series_id, team, season, "round", avg(finish_position) AS m
  FROM clean_results GROUP BY series_id, team, season, "round"
),
l AS (
  SELECT *, avg(m) OVER (PARTITION BY series_id, team ORDER BY season, "round"
                         ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS team_performance
  FROM tr
)
SELECT c.series_id, c.season, c."round", c.driver_id, l.team_performance
FROM clean_results c
JOIN l ON l.series_id = c.series_id AND l.team = c.team AND l.season = c.season AND l."round" = c."round"

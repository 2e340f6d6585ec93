-- Mean over the previous five races of finish minus the team's mean finish in that race.
WITH d AS (
  SELECT *, finish_position - avg(finish_position) OVER (PARTITION BY series_id, season, "round", team) AS d
  FROM clean_results
)
SELECT series_id, season, "round", driver_id,
  avg(d) OVER (PARTITION BY driver_id ORDER BY season, "round", series_id
               ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS teammate_delta
FROM d

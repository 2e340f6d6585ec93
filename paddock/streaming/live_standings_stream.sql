-- Driver standings per series and season over the cleaned results.
WITH t AS (
  SELECT series_id, season, driver_id, coalesce(sum(points), 0.0) AS points_total, count(*)::BIGINT AS races
  FROM clean_results GROUP BY series_id, season, driver_id
)
SELECT series_id, season, driver_id, points_total, races,
  CAST(rank() OVER (PARTITION BY series_id, season ORDER BY points_total DESC) AS INTEGER) AS standings_pos
FROM t

-- Established constructor standings: team points over earlier rows in (round, driver) order.
WITH p AS (
  SELECT *,
    lag(points) OVER w AS prev_points,
    sum(points) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_points
  FROM clean_results
  WINDOW w AS (PARTITION BY series_id, team, season ORDER BY "round", driver, driver_id)
),
q AS (
  SELECT *, CASE WHEN prev_points IS NULL THEN 0.0 ELSE coalesce(earlier_points, 0.0) END
    AS team_points_before_race
  FROM p
)
SELECT series_id, season, "round", driver_id, team_points_before_race,
  CAST(rank() OVER (PARTITION BY series_id, season, "round" ORDER BY team_points_before_race DESC)
       AS INTEGER) AS constructor_standings_pos
FROM q

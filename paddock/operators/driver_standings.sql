-- Season points before each race and the standings position that gives in the race.
WITH p AS (
  SELECT *,
    lag(points) OVER (PARTITION BY driver_id, season ORDER BY "round", series_id) AS prev_points,
    sum(points) OVER (PARTITION BY driver_id, season ORDER BY "round", series_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_points
  FROM clean_results
),
q AS (
  SELECT *, CASE WHEN prev_points IS NULL THEN 0.0 ELSE coalesce(earlier_points, 0.0) END
    AS driver_points_before_race
  FROM p
)
SELECT a.series_id, a.season, a."round", a.driver_id, a.driver_points_before_race,
  CAST(1 + (SELECT count(*) FROM q b
            WHERE b.series_id = a.series_id AND b.season = a.season AND b."round" = a."round"
              AND b.driver_points_before_race > a.driver_points_before_race) AS INTEGER)
    AS driver_standings_pos
FROM q a

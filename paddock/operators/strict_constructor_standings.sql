-- Leak-free constructor standings from per-race team points of earlier races only.
WITH tr AS (
  SELECT series_id, team, season, "round", coalesce(sum(points), 0.0) AS p
  FROM clean_results GROUP BY series_id, team, season, "round"
),
b AS (
  SELECT *, coalesce(sum(p) OVER (PARTITION BY series_id, team, season ORDER BY "round"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS tpb
  FROM tr
),
r AS (
  SELECT *, rank() OVER (PARTITION BY series_id, season, "round" ORDER BY tpb DESC) AS pos FROM b
)
SELECT c.series_id, c.season, c."round", c.driver_id, r.tpb AS team_points_before_race,
  CAST(r.pos AS INTEGER) AS constructor_standings_pos
FROM clean_results c
JOIN r ON r.series_id = c.series_id AND r.team = c.team AND r.season = c.season AND r."round" = c."round"

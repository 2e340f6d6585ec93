-- Raw results table: the latest export of every driver-race from usable sessions, with schedule names.
WITH usable AS (
  SELECT DISTINCT session_key FROM session_loads WHERE outcome = 'ok'
),
sched AS (
  SELECT series_id, season, round_number AS "round",
    arg_max(event_name, (published_at, event_key)) AS event_name,
    arg_max(location, (published_at, event_key)) AS circuit_name
  FROM event_schedule WHERE round_number >= 1
  GROUP BY series_id, season, round_number
),
ranked AS (
  SELECT r.*, row_number() OVER (
    PARTITION BY series_id, season, "round", driver_id ORDER BY exported_at DESC, session_key DESC) AS rn
  FROM race_results r
  WHERE session_key IN (SELECT session_key FROM usable)
)
SELECT x.series_id, x.season, x."round", x.driver_id, x.driver_number, x.abbreviation, x.full_name,
  x.team_name,
  CASE WHEN isnan(x.grid_position) THEN NULL ELSE x.grid_position END AS grid_position,
  CASE WHEN isnan(x.position) THEN NULL ELSE x.position END AS position,
  CASE WHEN isnan(x.points) THEN NULL ELSE x.points END AS points,
  x.status, x.q1, x.q2, x.q3, s.event_name, s.circuit_name
FROM ranked x JOIN sched s ON x.series_id = s.series_id AND x.season = s.season AND x."round" = s."round"
WHERE x.rn = 1

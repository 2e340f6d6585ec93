-- Quarantined race_results rows with the first failed check, one output row per input row.
WITH numbered AS (
  SELECT r.*,
    row_number() OVER (
      PARTITION BY session_key, series_id, season, "round", driver_id, driver_number, abbreviation,
        full_name, team_id, team_name, grid_position, position, points, status, q1, q2, q3, exported_at
      ORDER BY exported_at) AS copy_no,
    max(exported_at) OVER (PARTITION BY session_key, driver_id) AS newest
  FROM race_results r
),
checked AS (
  SELECT n.*,
    CASE
      WHEN session_key NOT IN (SELECT session_key FROM session_loads WHERE outcome = 'ok')
        THEN 'unusable_session'
      WHEN NOT EXISTS (
        SELECT 1 FROM event_schedule s
        WHERE s.series_id = n.series_id AND s.season = n.season AND s.round_number = n."round"
          AND s.round_number <> 0)
        THEN 'unscheduled'
      WHEN exported_at < newest THEN 'superseded'
      WHEN copy_no > 1 THEN 'repeat'
      WHEN isnan(grid_position) OR isnan(position) OR isnan(points)
        OR grid_position < 0 OR position < 0 OR points < 0
        OR grid_position <> floor(grid_position) OR position <> floor(position)
        THEN 'bad_value'
    END AS reason
  FROM numbered n
)
SELECT session_key, series_id, season, "round", driver_id, driver_number, abbreviation, full_name,
  team_id, team_name, grid_position, position, points, status, q1, q2, q3, exported_at, reason
FROM checked WHERE reason IS NOT NULL

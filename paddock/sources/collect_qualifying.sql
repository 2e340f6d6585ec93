-- Best qualifying lap per race and driver and its gap to the session's best, in seconds.
WITH best AS (
  SELECT series_id, season, "round", driver, min(lap_ms) AS best_lap_ms
  FROM session_laps
  WHERE session_type = 'Q'
    AND session_key IN (SELECT session_key FROM session_loads WHERE outcome = 'ok')
  GROUP BY series_id, season, "round", driver
)
SELECT series_id, season, "round", driver, best_lap_ms,
  (best_lap_ms - min(best_lap_ms) OVER (PARTITION BY series_id, season, "round")) / 1000.0 AS gap_to_pole
FROM best

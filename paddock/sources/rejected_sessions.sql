-- Sessions with load attempts but no successful one, and the rows each table holds for them.
WITH loads AS (
  SELECT session_key,
    max(CASE WHEN outcome = 'ok' THEN 1 ELSE 0 END) AS ok,
    count(*) AS attempts,
    arg_max(series_id, attempt) AS series_id,
    arg_max(season, attempt) AS season,
    arg_max("round", attempt) AS "round",
    arg_max(session_type, attempt) AS session_type,
    arg_max(outcome, attempt) AS last_outcome
  FROM session_loads GROUP BY session_key
),
rej AS (SELECT * FROM loads WHERE ok = 0),
rr AS (SELECT session_key, count(*) AS n FROM race_results GROUP BY session_key),
lp AS (SELECT session_key, count(*) AS n FROM session_laps GROUP BY session_key),
ws AS (SELECT session_key, count(*) AS n FROM weather_samples GROUP BY session_key)
SELECT rej.session_key, rej.series_id, rej.season, rej."round", rej.session_type,
  rej.attempts::BIGINT AS attempts, rej.last_outcome,
  coalesce(rr.n, 0)::BIGINT AS result_rows, coalesce(lp.n, 0)::BIGINT AS lap_rows,
  coalesce(ws.n, 0)::BIGINT AS sample_rows
FROM rej
LEFT JOIN rr ON rr.session_key = rej.session_key
LEFT JOIN lp ON lp.session_key = rej.session_key
LEFT JOIN ws ON ws.session_key = rej.session_key

-- Per race: wet if any usable sample had rain; mean air temperature over distinct samples.
WITH samples AS (
  SELECT DISTINCT session_key, series_id, season, "round", sample_ts, rainfall,
    CASE WHEN isnan(air_temp) THEN NULL ELSE air_temp END AS air_temp
  FROM weather_samples
  WHERE session_key IN (SELECT session_key FROM session_loads WHERE outcome = 'ok')
)
SELECT series_id, season, "round",
  max(CASE WHEN rainfall THEN 1 ELSE 0 END)::INTEGER AS is_wet_race,
  avg(air_temp) AS air_temp
FROM samples
GROUP BY series_id, season, "round"

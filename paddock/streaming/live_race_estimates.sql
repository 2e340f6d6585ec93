-- For every timed qualifying lap, the driver's standing at the instant it ends, and the estimated finish.
WITH laps AS (
  SELECT DISTINCT session_key, series_id, season, "round", driver, lap_number, lap_ms,
    lap_start + to_milliseconds(lap_ms) AS ended_at
  FROM session_laps
  WHERE session_type = 'Q' AND lap_ms IS NOT NULL
    AND session_key IN (SELECT session_key FROM session_loads WHERE outcome = 'ok')
),
seen AS (
  SELECT a.session_key, a.driver, a.lap_number, b.driver AS other, min(b.lap_ms) AS fastest
  FROM laps a JOIN laps b ON b.session_key = a.session_key AND b.ended_at <= a.ended_at
  GROUP BY a.session_key, a.driver, a.lap_number, b.driver
),
own AS (SELECT session_key, driver, lap_number, fastest AS best_lap_ms FROM seen WHERE other = driver),
standing AS (
  SELECT o.session_key, o.driver, o.lap_number, o.best_lap_ms,
    CAST(1 + count(*) FILTER (WHERE s.fastest < o.best_lap_ms) AS INTEGER) AS provisional_grid,
    (o.best_lap_ms - min(s.fastest)) / 1000.0 AS gap_to_pole
  FROM own o JOIN seen s USING (session_key, driver, lap_number)
  GROUP BY o.session_key, o.driver, o.lap_number, o.best_lap_ms
),
entry AS (SELECT DISTINCT series_id, season, "round", driver FROM laps),
known AS (
  SELECT e.series_id, e.season, e."round", e.driver, c.driver_id
  FROM entry e JOIN clean_results c
    ON c.series_id = e.series_id AND c.driver = e.driver AND (c.season, c."round") < (e.season, e."round")
  QUALIFY row_number() OVER (
    PARTITION BY e.series_id, e.season, e."round", e.driver ORDER BY c.season DESC, c."round" DESC, c.driver_id) = 1
),
history AS (
  SELECT k.series_id, k.season, k."round", k.driver, c.finish_position,
    row_number() OVER (
      PARTITION BY k.series_id, k.season, k."round", k.driver
      ORDER BY c.season DESC, c."round" DESC, c.series_id DESC) - 1 AS ago
  FROM known k JOIN clean_results c
    ON c.driver_id = k.driver_id AND (c.season, c."round", c.series_id) < (k.season, k."round", k.series_id)
),
form AS (
  SELECT series_id, season, "round", driver,
    sum(pow(2.0 / 3.0, ago) * finish_position) / sum(pow(2.0 / 3.0, ago)) AS weighted_finish_form
  FROM history GROUP BY series_id, season, "round", driver
)
SELECT l.session_key, l.series_id, l.season, l."round", l.driver, l.lap_number, l.ended_at,
  s.best_lap_ms, s.provisional_grid, s.gap_to_pole,
  0.6 * s.provisional_grid + 0.4 * f.weighted_finish_form AS estimated_finish
FROM laps l
JOIN standing s USING (session_key, driver, lap_number)
LEFT JOIN form f USING (series_id, season, "round", driver)

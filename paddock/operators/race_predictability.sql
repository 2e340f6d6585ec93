-- Race-level error of the fixed scorer over 2025 finishers, races ranked by it.
WITH r AS (
  SELECT c.*, w.weighted_finish_form,
    round(0.6 * c.grid_position + 0.4 * w.weighted_finish_form, 6) AS score
  FROM clean_results c JOIN weighted_finish_form w USING (series_id, season, "round", driver_id)
  WHERE c.season = 2025 AND c.dnf = 0 AND w.weighted_finish_form IS NOT NULL
),
p AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, season, "round" ORDER BY score, driver, driver_id) AS pp
  FROM r
),
m AS (
  SELECT series_id, season, "round", count(*)::BIGINT AS n, avg(abs(pp - finish_position)) AS mae
  FROM p GROUP BY series_id, season, "round"
)
SELECT series_id, season, "round", n, mae,
  CAST(row_number() OVER (ORDER BY mae, series_id, season, "round") AS INTEGER) AS place
FROM m

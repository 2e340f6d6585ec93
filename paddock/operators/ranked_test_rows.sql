-- Holdout rows scored by the fixed scorer and ranked within their race.
WITH s AS (
  SELECT *, round(0.6 * grid_position + 0.4 * weighted_finish_form, 6) AS score
  FROM training_rows WHERE split = 'test'
)
SELECT *, CAST(row_number() OVER (PARTITION BY series_id, season, "round" ORDER BY score, driver, driver_id)
               AS INTEGER) AS predicted_position
FROM s

-- Five best and five worst races by ranked-prediction MAE.
WITH b AS (
  SELECT 'best' AS side, row_number() OVER (ORDER BY mae, series_id, season, "round") AS place, * FROM race_mae
),
w AS (
  SELECT 'worst' AS side, row_number() OVER (ORDER BY mae DESC, series_id, season, "round") AS place, * FROM race_mae
)
SELECT side, CAST(place AS INTEGER) AS place, series_id, season, "round", round_even(mae, 3) AS mae FROM b WHERE place <= 5
UNION ALL
SELECT side, CAST(place AS INTEGER), series_id, season, "round", round_even(mae, 3) FROM w WHERE place <= 5

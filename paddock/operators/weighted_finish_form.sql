-- Exponentially weighted mean (span 5, weight 2/3 per step back) of each driver's earlier finishes.
WITH n AS (
  SELECT series_id, season, "round", driver_id, finish_position,
    row_number() OVER (PARTITION BY driver_id ORDER BY season, "round", series_id) AS rn
  FROM clean_results
)
SELECT a.series_id, a.season, a."round", a.driver_id,
  sum(pow(2.0 / 3.0, a.rn - 1 - b.rn) * b.finish_position) / sum(pow(2.0 / 3.0, a.rn - 1 - b.rn))
    AS weighted_finish_form
FROM n a
LEFT JOIN n b ON b.driver_id = a.driver_id AND b.rn < a.rn AND b.rn >= a.rn - 100
GROUP BY a.series_id, a.season, a."round", a.driver_id

-- Gap to pole per cleaned row, a missing gap filled with the race's exact median gap.
WITH j AS (
  SELECT c.series_id, c.season, c."round", c.driver_id, q.gap_to_pole
  FROM clean_results c
  LEFT JOIN collect_qualifying q
    ON c.series_id = q.series_id AND c.season = q.season AND c."round" = q."round" AND c.driver = q.driver
)
SELECT series_id, season, "round", driver_id,
  coalesce(gap_to_pole, median(gap_to_pole) OVER (PARTITION BY series_id, season, "round")) AS gap_to_pole
FROM j

-- The first ten feature rows in race order.
SELECT * FROM feature_table ORDER BY season, "round", series_id, driver, driver_id LIMIT 10

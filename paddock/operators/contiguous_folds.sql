-- Five contiguous folds over the training rows in chronological order.
SELECT series_id, season, "round", driver_id,
  CAST(ntile(5) OVER (ORDER BY season, "round", series_id, driver, driver_id) AS INTEGER) AS fold
FROM training_rows WHERE split = 'train'

-- Actual, predicted position, signed and absolute error per holdout row.
SELECT series_id, season, "round", driver_id, finish_position AS actual, predicted_position,
  CAST(predicted_position - finish_position AS INTEGER) AS error,
  CAST(abs(predicted_position - finish_position) AS INTEGER) AS abs_error
FROM ranked_test_rows

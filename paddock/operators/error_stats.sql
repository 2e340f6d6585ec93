-- MAE of raw scores; mean and population std of ranked errors.
SELECT count(*)::BIGINT AS n, avg(abs(score - finish_position)) AS raw_mae,
  avg(predicted_position - finish_position) AS mean_error,
  stddev_pop(predicted_position - finish_position) AS std_error
FROM ranked_test_rows

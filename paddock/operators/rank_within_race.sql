-- Fixed-scorer score and predicted position of each holdout row.
SELECT series_id, season, "round", driver_id, score, predicted_position FROM ranked_test_rows

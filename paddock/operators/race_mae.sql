-- MAE of ranked predictions per race.
SELECT series_id, season, "round", count(*)::BIGINT AS n,
  avg(abs(predicted_position - finish_position)) AS mae
FROM ranked_test_rows GROUP BY series_id, season, "round"

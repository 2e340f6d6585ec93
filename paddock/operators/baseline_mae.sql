-- Holdout MAE of grid position and of weighted form used as predictions.
SELECT count(*)::BIGINT AS n,
  avg(abs(grid_position - finish_position)) AS grid_mae,
  avg(abs(weighted_finish_form - finish_position)) AS form_mae
FROM training_rows WHERE split = 'test'

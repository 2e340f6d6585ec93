-- Least-squares line of finish on grid, sampled at 100 points from 1 to 20.
WITH l AS (
  SELECT regr_slope(finish_position, grid_position) AS slope,
    regr_intercept(finish_position, grid_position) AS intercept
  FROM feature_table
)
SELECT CAST(k AS INTEGER) AS k, 1 + (k - 1) * 19.0 / 99.0 AS x,
  intercept + slope * (1 + (k - 1) * 19.0 / 99.0) AS y, slope, intercept
FROM l, range(1, 101) t(k)

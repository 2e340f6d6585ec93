-- Every report on the feature table as one row per key and column.
SELECT 'null_audit' AS report, column_name::VARCHAR AS item,
  unnest(['null_count']) AS metric, unnest(["null_count"::DOUBLE]) AS value
FROM null_audit
UNION ALL
SELECT 'race_calendar' AS report, series_id || '/' || season || '/' || "round" AS item,
  unnest(['ord']) AS metric, unnest(["ord"::DOUBLE]) AS value
FROM race_calendar
UNION ALL
SELECT 'finish_histogram' AS report, bin::VARCHAR AS item,
  unnest(['bin_lo', 'bin_hi', 'count', 'mean_finish']) AS metric, unnest(["bin_lo"::DOUBLE, "bin_hi"::DOUBLE, "count"::DOUBLE, "mean_finish"::DOUBLE]) AS value
FROM finish_histogram
UNION ALL
SELECT 'finish_density' AS report, j::VARCHAR AS item,
  unnest(['x', 'density', 'scaled_count']) AS metric, unnest(["x"::DOUBLE, "density"::DOUBLE, "scaled_count"::DOUBLE]) AS value
FROM finish_density
UNION ALL
SELECT 'correlation_matrix' AS report, var_a || '/' || var_b AS item,
  unnest(['corr']) AS metric, unnest(["corr"::DOUBLE]) AS value
FROM correlation_matrix
UNION ALL
SELECT 'target_correlation' AS report, feature::VARCHAR AS item,
  unnest(['corr', 'ord']) AS metric, unnest(["corr"::DOUBLE, "ord"::DOUBLE]) AS value
FROM target_correlation
UNION ALL
SELECT 'grid_finish_trend' AS report, k::VARCHAR AS item,
  unnest(['x', 'y', 'slope', 'intercept']) AS metric, unnest(["x"::DOUBLE, "y"::DOUBLE, "slope"::DOUBLE, "intercept"::DOUBLE]) AS value
FROM grid_finish_trend
UNION ALL
SELECT 'baseline_mae' AS report, '' AS item,
  unnest(['n', 'grid_mae', 'form_mae']) AS metric, unnest(["n"::DOUBLE, "grid_mae"::DOUBLE, "form_mae"::DOUBLE]) AS value
FROM baseline_mae
UNION ALL
SELECT 'error_stats' AS report, '' AS item,
  unnest(['n', 'raw_mae', 'mean_error', 'std_error']) AS metric, unnest(["n"::DOUBLE, "raw_mae"::DOUBLE, "mean_error"::DOUBLE, "std_error"::DOUBLE]) AS value
FROM error_stats
UNION ALL
SELECT 'error_histogram' AS report, bin::VARCHAR AS item,
  unnest(['bin_lo', 'bin_hi', 'count']) AS metric, unnest(["bin_lo"::DOUBLE, "bin_hi"::DOUBLE, "count"::DOUBLE]) AS value
FROM error_histogram
UNION ALL
SELECT 'race_mae' AS report, series_id || '/' || season || '/' || "round" AS item,
  unnest(['n', 'mae']) AS metric, unnest(["n"::DOUBLE, "mae"::DOUBLE]) AS value
FROM race_mae

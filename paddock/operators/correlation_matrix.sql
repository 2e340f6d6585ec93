-- Pairwise-complete Pearson correlations among the base features and the label, lower triangle.
WITH base AS (
  SELECT row_number() OVER () AS rid,
    CAST(grid_position AS DOUBLE) AS grid_position, weighted_finish_form, team_performance, dnf_rate_last5,
    driver_points_before_race, CAST(driver_standings_pos AS DOUBLE) AS driver_standings_pos,
    avg_position_gain, gap_to_pole, CAST(finish_position AS DOUBLE) AS finish_position
  FROM feature_table
),
long AS (
  UNPIVOT base ON grid_position, weighted_finish_form, team_performance, dnf_rate_last5,
    driver_points_before_race, driver_standings_pos, avg_position_gain, gap_to_pole, finish_position
  INTO NAME var VALUE val
),
ord AS (
  SELECT * FROM (VALUES ('grid_position', 1), ('weighted_finish_form', 2), ('team_performance', 3),
    ('dnf_rate_last5', 4), ('driver_points_before_race', 5), ('driver_standings_pos', 6),
    ('avg_position_gain', 7), ('gap_to_pole', 8), ('finish_position', 9)) t(var, i)
),
pairs AS (
  SELECT a.var AS var_a, b.var AS var_b, a.val AS x, b.val AS y
  FROM long a JOIN long b ON a.rid = b.rid
  JOIN ord oa ON oa.var = a.var JOIN ord ob ON ob.var = b.var
  WHERE oa.i > ob.i
)
SELECT var_a, var_b,
  CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0
       THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS corr
FROM pairs GROUP BY var_a, var_b

-- Gaussian kernel density of finish positions on a 200-point grid, summed over every row.
WITH v AS (SELECT CAST(finish_position AS DOUBLE) AS x FROM feature_table WHERE finish_position IS NOT NULL),
s AS (
  SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi,
    stddev_samp(x) * pow(count(*), -0.2) AS h
  FROM v
),
g AS (SELECT CAST(j AS INTEGER) AS j, lo + j * (hi - lo) / 199 AS gx FROM s, range(0, 200) t(j))
SELECT g.j, g.gx AS x,
  CASE WHEN s.n >= 2 AND s.sd > 0 THEN
    (SELECT sum(exp(-pow(g.gx - v.x, 2) / (2 * s.h * s.h))) FROM v) / (s.n * s.h * sqrt(2 * pi())) END AS density,
  CASE WHEN s.n >= 2 AND s.sd > 0 THEN
    (SELECT sum(exp(-pow(g.gx - v.x, 2) / (2 * s.h * s.h))) FROM v) / (s.n * s.h * sqrt(2 * pi()))
      * s.n * (s.hi - s.lo) / 20 END AS scaled_count
FROM g CROSS JOIN s

-- Finish positions in twenty equal-width bins with the overall mean.
WITH e AS (SELECT CAST(finish_position AS DOUBLE) AS x FROM feature_table WHERE finish_position IS NOT NULL),
s AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi,
         count(*) AS n, avg(x) AS mean_finish
  FROM e
),
bins AS (
  SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * ((hi - lo) / 20) AS bin_lo,
    lo + i * ((hi - lo) / 20) AS bin_hi, mean_finish
  FROM s, range(1, 21) t(i) WHERE n > 0
)
SELECT b.bin, b.bin_lo, b.bin_hi,
  (SELECT count(*) FROM e WHERE (e.x >= b.bin_lo AND e.x < b.bin_hi) OR (b.bin = 20 AND e.x = b.bin_hi))::BIGINT
    AS count,
  b.mean_finish
FROM bins b

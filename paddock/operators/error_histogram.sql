-- Ranked prediction errors in thirty equal-width bins (one bin when all errors are equal).
WITH e AS (SELECT CAST(predicted_position - finish_position AS DOUBLE) AS x FROM ranked_test_rows),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM e),
bins AS (
  SELECT CAST(i AS INTEGER) AS bin,
    CASE WHEN lo = hi THEN lo ELSE lo + (i - 1) * ((hi - lo) / 30) END AS bin_lo,
    CASE WHEN lo = hi THEN lo ELSE lo + i * ((hi - lo) / 30) END AS bin_hi
  FROM s, range(1, 31) t(i)
  WHERE n > 0 AND (lo < hi OR i = 1)
)
SELECT b.bin, b.bin_lo, b.bin_hi,
  (SELECT count(*) FROM e WHERE (e.x >= b.bin_lo AND e.x < b.bin_hi)
      OR (b.bin = (SELECT max(bin) FROM bins) AND e.x = b.bin_hi))::BIGINT AS count
FROM bins b

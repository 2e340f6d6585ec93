-- Rows, non-finishes, their percentage and remaining finishers of the cleaned results.
SELECT count(*)::BIGINT AS "rows", coalesce(sum(dnf), 0)::BIGINT AS dnf_rows,
  CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * sum(dnf) / count(*) END AS dnf_pct,
  (count(*) - coalesce(sum(dnf), 0))::BIGINT AS finisher_rows
FROM clean_results

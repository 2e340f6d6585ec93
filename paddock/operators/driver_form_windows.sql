-- Lagged means over each driver's previous five rows (clean_results input).
WITH f AS (
  SELECT *, finish_position - avg(finish_position) OVER (PARTITION BY series_id, season, "round") AS vs_field
  FROM clean_results
)
SELECT series_id, season, "round", driver_id,
  avg(finish_position) OVER w AS driver_recent_form,
  avg(dnf) OVER w AS dnf_rate_last5,
  avg(grid_position - finish_position) OVER w AS avg_position_gain,
  avg(vs_field) OVER w AS driver_vs_field
FROM f
WINDOW w AS (PARTITION BY driver_id ORDER BY season, "round", series_id
             ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)

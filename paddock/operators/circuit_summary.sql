-- Per circuit: races with results, result rows, non-finish rate, mean gain, wet-race share.
WITH rc AS (
  SELECT series_id, season, round_number AS "round", arg_max(circuit_id, (published_at, event_key)) AS circuit_id
  FROM event_schedule WHERE round_number >= 1 GROUP BY series_id, season, round_number
),
r AS (
  SELECT c.series_id, c.season, c."round", count(*) AS n, sum(c.dnf) AS dnf,
    sum(c.grid_position - c.finish_position) AS gain
  FROM clean_results c GROUP BY c.series_id, c.season, c."round"
),
j AS (
  SELECT r.*, rc.circuit_id, w.is_wet_race
  FROM r JOIN rc USING (series_id, season, "round")
  LEFT JOIN collect_weather w USING (series_id, season, "round")
)
SELECT j.circuit_id, ci.circuit_name, ci.country, count(*)::BIGINT AS races, sum(n)::BIGINT AS result_rows,
  sum(dnf) / sum(n) AS dnf_rate, sum(gain) / sum(n) AS mean_position_gain,
  CASE WHEN count(is_wet_race) = 0 THEN NULL ELSE sum(is_wet_race) / count(is_wet_race) END AS wet_race_share
FROM j LEFT JOIN circuits ci ON ci.circuit_id = j.circuit_id
GROUP BY j.circuit_id, ci.circuit_name, ci.country

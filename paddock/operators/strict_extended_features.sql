-- Leak-free extended features: prior from seasons before 2025, team encoding from earlier races.
WITH fin AS (SELECT * FROM feature_table WHERE dnf = 0),
pr AS (SELECT avg(finish_position) AS prior FROM fin WHERE season < 2025),
tr AS (
  SELECT series_id, team, season, "round", sum(finish_position) AS s, count(*) AS c
  FROM fin GROUP BY series_id, team, season, "round"
),
te AS (
  SELECT *, sum(s) OVER w / sum(c) OVER w AS enc
  FROM tr
  WINDOW w AS (PARTITION BY series_id, team ORDER BY season, "round"
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
e AS (
  SELECT fin.*, te.enc,
    avg(fin.finish_position) OVER (PARTITION BY fin.driver_id ORDER BY fin.season, fin."round", fin.series_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS dte,
    avg(fin.finish_position) OVER (PARTITION BY fin.driver_id, fin.season ORDER BY fin."round", fin.series_id
                                   ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS isf,
    avg(fin.gap_to_pole) OVER (PARTITION BY fin.series_id, fin.season, fin."round") AS mu,
    stddev_samp(fin.gap_to_pole) OVER (PARTITION BY fin.series_id, fin.season, fin."round") AS sd
  FROM fin
  JOIN te ON te.series_id = fin.series_id AND te.team = fin.team AND te.season = fin.season
    AND te."round" = fin."round"
)
SELECT series_id, season, "round", driver_id, finish_position,
  coalesce(dte, prior) AS driver_target_enc,
  coalesce(enc, prior) AS team_target_enc,
  CASE WHEN sd > 0 THEN (gap_to_pole - mu) / sd ELSE 0.0 END AS gap_to_pole_norm,
  coalesce(isf, prior) AS intra_season_form
FROM e CROSS JOIN pr

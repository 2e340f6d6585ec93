-- Extra features on finishers: prior-backed target encodings, normalised gap, in-season form.
WITH fin AS (SELECT * FROM feature_table WHERE dnf = 0),
pr AS (SELECT avg(finish_position) AS prior FROM fin),
e AS (
  SELECT fin.*,
    avg(finish_position) OVER (PARTITION BY driver_id ORDER BY season, "round", series_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS dte,
    avg(finish_position) OVER (PARTITION BY series_id, team ORDER BY season, "round", driver, driver_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS tte,
    avg(finish_position) OVER (PARTITION BY driver_id, season ORDER BY "round", series_id
                               ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS isf,
    avg(gap_to_pole) OVER (PARTITION BY series_id, season, "round") AS mu,
    stddev_samp(gap_to_pole) OVER (PARTITION BY series_id, season, "round") AS sd
  FROM fin
)
SELECT series_id, season, "round", driver_id, finish_position,
  coalesce(dte, prior) AS driver_target_enc,
  coalesce(tte, prior) AS team_target_enc,
  CASE WHEN sd > 0 THEN (gap_to_pole - mu) / sd ELSE 0.0 END AS gap_to_pole_norm,
  coalesce(isf, prior) AS intra_season_form
FROM e CROSS JOIN pr

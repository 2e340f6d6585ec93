-- Races of the feature table per series, newest season first, rounds ascending.
SELECT series_id, season, "round",
  CAST(row_number() OVER (PARTITION BY series_id ORDER BY season DESC, "round") AS INTEGER) AS ord
FROM (SELECT DISTINCT series_id, season, "round" FROM feature_table)

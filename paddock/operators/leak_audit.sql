-- Rows where the established and the leak-free form of each leak-prone feature disagree.
WITH t AS (
  SELECT r.team_performance AS r1, s.team_performance AS s1,
    r.team_points_before_race AS r2, s.team_points_before_race AS s2,
    CAST(r.constructor_standings_pos AS DOUBLE) AS r3, CAST(s.constructor_standings_pos AS DOUBLE) AS s3
  FROM feature_table r JOIN strict_feature_table s USING (series_id, season, "round", driver_id)
),
x AS (
  SELECT r.driver_target_enc AS r1, s.driver_target_enc AS s1,
    r.team_target_enc AS r2, s.team_target_enc AS s2,
    r.intra_season_form AS r3, s.intra_season_form AS s3
  FROM extended_features r JOIN strict_extended_features s USING (series_id, season, "round", driver_id)
)
SELECT 'team_performance' AS feature, count(*)::BIGINT AS rows_compared,
  count(*) FILTER (WHERE (r1 IS NULL) <> (s1 IS NULL) OR abs(r1 - s1) > 1e-9 * greatest(1.0, abs(s1)))::BIGINT AS rows_different FROM t
UNION ALL
SELECT 'team_points_before_race', count(*)::BIGINT,
  count(*) FILTER (WHERE (r2 IS NULL) <> (s2 IS NULL) OR abs(r2 - s2) > 1e-9 * greatest(1.0, abs(s2)))::BIGINT FROM t
UNION ALL
SELECT 'constructor_standings_pos', count(*)::BIGINT,
  count(*) FILTER (WHERE (r3 IS NULL) <> (s3 IS NULL) OR abs(r3 - s3) > 1e-9 * greatest(1.0, abs(s3)))::BIGINT FROM t
UNION ALL
SELECT 'driver_target_enc', count(*)::BIGINT,
  count(*) FILTER (WHERE (r1 IS NULL) <> (s1 IS NULL) OR abs(r1 - s1) > 1e-9 * greatest(1.0, abs(s1)))::BIGINT FROM x
UNION ALL
SELECT 'team_target_enc', count(*)::BIGINT,
  count(*) FILTER (WHERE (r2 IS NULL) <> (s2 IS NULL) OR abs(r2 - s2) > 1e-9 * greatest(1.0, abs(s2)))::BIGINT FROM x
UNION ALL
SELECT 'intra_season_form', count(*)::BIGINT,
  count(*) FILTER (WHERE (r3 IS NULL) <> (s3 IS NULL) OR abs(r3 - s3) > 1e-9 * greatest(1.0, abs(s3)))::BIGINT FROM x

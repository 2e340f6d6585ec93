-- Correlation of each base feature with the finish label, numbered ascending, NULL last.
WITH c AS (SELECT var_b AS feature, corr FROM correlation_matrix WHERE var_a = 'finish_position')
SELECT feature, corr,
  CAST(row_number() OVER (ORDER BY corr ASC NULLS LAST, feature) AS INTEGER) AS ord
FROM c

-- NULL and NaN counts and statistics of the valid readings per feature and table.
WITH t AS (
  SELECT 'wine_assays' AS table_name, fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide, total_sulfur_dioxide, density, ph, sulphates, alcohol FROM wine_assays
  UNION ALL SELECT 'holdout_assays', fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide, total_sulfur_dioxide, density, ph, sulphates, alcohol FROM holdout_assays
  UNION ALL SELECT 'incoming_assays', fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide, total_sulfur_dioxide, density, ph, sulphates, alcohol FROM incoming_assays
), u AS (
  FROM t UNPIVOT INCLUDE NULLS (v FOR feature IN (fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide, total_sulfur_dioxide, density, ph, sulphates, alcohol))
)
SELECT table_name, feature,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE isnan(v)) AS BIGINT) AS n_nan,
       min(v) FILTER (WHERE NOT isnan(v)) AS min,
       max(v) FILTER (WHERE NOT isnan(v)) AS max,
       avg(v) FILTER (WHERE NOT isnan(v)) AS mean,
       stddev_samp(v) FILTER (WHERE NOT isnan(v)) AS stddev
FROM u GROUP BY table_name, feature

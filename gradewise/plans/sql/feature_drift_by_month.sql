-- Monthly mean and stddev of each reading on incoming deliveries against the fitted training rows,
-- with the shift of the mean in training standard deviations.
WITH cur AS (
  SELECT strftime(measured_at AT TIME ZONE 'UTC', '%Y-%m') AS month, feature,
         CASE WHEN isnan(v) THEN NULL ELSE v END AS v
  FROM incoming_assays UNPIVOT INCLUDE NULLS (v FOR feature IN (fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide, total_sulfur_dioxide, density, ph, sulphates, alcohol))
), fit AS (
  SELECT fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide, total_sulfur_dioxide, density, ph, sulphates, alcohol FROM wine_assays
  WHERE quality IS NOT NULL AND quality <> 3
    AND fixed_acidity IS NOT NULL AND NOT isnan(fixed_acidity)
    AND volatile_acidity IS NOT NULL AND NOT isnan(volatile_acidity)
    AND citric_acid IS NOT NULL AND NOT isnan(citric_acid)
    AND residual_sugar IS NOT NULL AND NOT isnan(residual_sugar)
    AND chlorides IS NOT NULL AND NOT isnan(chlorides)
    AND free_sulfur_dioxide IS NOT NULL AND NOT isnan(free_sulfur_dioxide)
    AND total_sulfur_dioxide IS NOT NULL AND NOT isnan(total_sulfur_dioxide)
    AND density IS NOT NULL AND NOT isnan(density)
    AND ph IS NOT NULL AND NOT isnan(ph)
    AND sulphates IS NOT NULL AND NOT isnan(sulphates)
    AND alcohol IS NOT NULL AND NOT isnan(alcohol)
), ref AS (
  SELECT feature, avg(v) AS reference_mean, stddev_samp(v) AS reference_stddev
  FROM fit UNPIVOT (v FOR feature IN (fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide, total_sulfur_dioxide, density, ph, sulphates, alcohol)) GROUP BY feature
), m AS (
  SELECT month, feature, count(v) AS n_rows, avg(v) AS mean, stddev_samp(v) AS stddev FROM cur GROUP BY month, feature
)
SELECT m.month, m.feature, CAST(m.n_rows AS BIGINT) AS n_rows, m.mean, m.stddev, ref.reference_mean, ref.reference_stddev,
       CASE WHEN ref.reference_stddev > 0 THEN (m.mean - ref.reference_mean) / ref.reference_stddev END AS shift
FROM m JOIN ref USING (feature)

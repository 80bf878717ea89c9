-- Sample standard deviation of each feature over the fitted training rows.
WITH fit AS (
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
), u AS (UNPIVOT fit ON fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide, total_sulfur_dioxide, density, ph, sulphates, alcohol INTO NAME feature VALUE v)
SELECT feature,
  CAST(CASE feature
    WHEN 'fixed_acidity' THEN 1
    WHEN 'volatile_acidity' THEN 2
    WHEN 'citric_acid' THEN 3
    WHEN 'residual_sugar' THEN 4
    WHEN 'chlorides' THEN 5
    WHEN 'free_sulfur_dioxide' THEN 6
    WHEN 'total_sulfur_dioxide' THEN 7
    WHEN 'density' THEN 8
    WHEN 'ph' THEN 9
    WHEN 'sulphates' THEN 10
    WHEN 'alcohol' THEN 11
  END AS INTEGER) AS position,
  stddev_samp(v) AS stddev
FROM u GROUP BY feature

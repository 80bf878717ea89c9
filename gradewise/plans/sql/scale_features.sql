-- Usable holdout readings times the inverse of the training deviation (0 where it is 0), not centred.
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
), s AS (
  SELECT stddev_samp(fixed_acidity) AS fixed_acidity, stddev_samp(volatile_acidity) AS volatile_acidity, stddev_samp(citric_acid) AS citric_acid, stddev_samp(residual_sugar) AS residual_sugar, stddev_samp(chlorides) AS chlorides, stddev_samp(free_sulfur_dioxide) AS free_sulfur_dioxide, stddev_samp(total_sulfur_dioxide) AS total_sulfur_dioxide, stddev_samp(density) AS density, stddev_samp(ph) AS ph, stddev_samp(sulphates) AS sulphates, stddev_samp(alcohol) AS alcohol FROM fit
)
SELECT h.assay_id, [
    CASE WHEN (SELECT fixed_acidity FROM s) = 0 THEN 0.0 ELSE h.fixed_acidity * (1.0 / (SELECT fixed_acidity FROM s)) END,
    CASE WHEN (SELECT volatile_acidity FROM s) = 0 THEN 0.0 ELSE h.volatile_acidity * (1.0 / (SELECT volatile_acidity FROM s)) END,
    CASE WHEN (SELECT citric_acid FROM s) = 0 THEN 0.0 ELSE h.citric_acid * (1.0 / (SELECT citric_acid FROM s)) END,
    CASE WHEN (SELECT residual_sugar FROM s) = 0 THEN 0.0 ELSE h.residual_sugar * (1.0 / (SELECT residual_sugar FROM s)) END,
    CASE WHEN (SELECT chlorides FROM s) = 0 THEN 0.0 ELSE h.chlorides * (1.0 / (SELECT chlorides FROM s)) END,
    CASE WHEN (SELECT free_sulfur_dioxide FROM s) = 0 THEN 0.0 ELSE h.free_sulfur_dioxide * (1.0 / (SELECT free_sulfur_dioxide FROM s)) END,
    CASE WHEN (SELECT total_sulfur_dioxide FROM s) = 0 THEN 0.0 ELSE h.total_sulfur_dioxide * (1.0 / (SELECT total_sulfur_dioxide FROM s)) END,
    CASE WHEN (SELECT density FROM s) = 0 THEN 0.0 ELSE h.density * (1.0 / (SELECT density FROM s)) END,
    CASE WHEN (SELECT ph FROM s) = 0 THEN 0.0 ELSE h.ph * (1.0 / (SELECT ph FROM s)) END,
    CASE WHEN (SELECT sulphates FROM s) = 0 THEN 0.0 ELSE h.sulphates * (1.0 / (SELECT sulphates FROM s)) END,
    CASE WHEN (SELECT alcohol FROM s) = 0 THEN 0.0 ELSE h.alcohol * (1.0 / (SELECT alcohol FROM s)) END
  ] AS scaled
FROM holdout_assays h
WHERE h.fixed_acidity IS NOT NULL AND NOT isnan(h.fixed_acidity)
  AND h.volatile_acidity IS NOT NULL AND NOT isnan(h.volatile_acidity)
  AND h.citric_acid IS NOT NULL AND NOT isnan(h.citric_acid)
  AND h.residual_sugar IS NOT NULL AND NOT isnan(h.residual_sugar)
  AND h.chlorides IS NOT NULL AND NOT isnan(h.chlorides)
  AND h.free_sulfur_dioxide IS NOT NULL AND NOT isnan(h.free_sulfur_dioxide)
  AND h.total_sulfur_dioxide IS NOT NULL AND NOT isnan(h.total_sulfur_dioxide)
  AND h.density IS NOT NULL AND NOT isnan(h.density)
  AND h.ph IS NOT NULL AND NOT isnan(h.ph)
  AND h.sulphates IS NOT NULL AND NOT isnan(h.sulphates)
  AND h.alcohol IS NOT NULL AND NOT isnan(h.alcohol)

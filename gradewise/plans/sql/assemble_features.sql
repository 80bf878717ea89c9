-- The eleven readings of every usable training assay as one list, in feature order.
SELECT assay_id, [fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide, total_sulfur_dioxide, density, ph, sulphates, alcohol] AS features
FROM wine_assays
WHERE fixed_acidity IS NOT NULL AND NOT isnan(fixed_acidity)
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

-- Labelled assay rows with a NULL or NaN reading (first one in feature order) or a missing grade.
WITH t AS (
  SELECT 'wine_assays' AS table_name, * FROM wine_assays
  UNION ALL BY NAME SELECT 'holdout_assays' AS table_name, * FROM holdout_assays
), r AS (
  SELECT table_name, assay_id,
  CASE
    WHEN fixed_acidity IS NULL THEN 'null_feature' WHEN isnan(fixed_acidity) THEN 'nan_feature'
    WHEN volatile_acidity IS NULL THEN 'null_feature' WHEN isnan(volatile_acidity) THEN 'nan_feature'
    WHEN citric_acid IS NULL THEN 'null_feature' WHEN isnan(citric_acid) THEN 'nan_feature'
    WHEN residual_sugar IS NULL THEN 'null_feature' WHEN isnan(residual_sugar) THEN 'nan_feature'
    WHEN chlorides IS NULL THEN 'null_feature' WHEN isnan(chlorides) THEN 'nan_feature'
    WHEN free_sulfur_dioxide IS NULL THEN 'null_feature' WHEN isnan(free_sulfur_dioxide) THEN 'nan_feature'
    WHEN total_sulfur_dioxide IS NULL THEN 'null_feature' WHEN isnan(total_sulfur_dioxide) THEN 'nan_feature'
    WHEN density IS NULL THEN 'null_feature' WHEN isnan(density) THEN 'nan_feature'
    WHEN ph IS NULL THEN 'null_feature' WHEN isnan(ph) THEN 'nan_feature'
    WHEN sulphates IS NULL THEN 'null_feature' WHEN isnan(sulphates) THEN 'nan_feature'
    WHEN alcohol IS NULL THEN 'null_feature' WHEN isnan(alcohol) THEN 'nan_feature'
    WHEN quality IS NULL THEN 'null_label'
  END AS reason,
  CASE
    WHEN fixed_acidity IS NULL OR isnan(fixed_acidity) THEN 'fixed_acidity'
    WHEN volatile_acidity IS NULL OR isnan(volatile_acidity) THEN 'volatile_acidity'
    WHEN citric_acid IS NULL OR isnan(citric_acid) THEN 'citric_acid'
    WHEN residual_sugar IS NULL OR isnan(residual_sugar) THEN 'residual_sugar'
    WHEN chlorides IS NULL OR isnan(chlorides) THEN 'chlorides'
    WHEN free_sulfur_dioxide IS NULL OR isnan(free_sulfur_dioxide) THEN 'free_sulfur_dioxide'
    WHEN total_sulfur_dioxide IS NULL OR isnan(total_sulfur_dioxide) THEN 'total_sulfur_dioxide'
    WHEN density IS NULL OR isnan(density) THEN 'density'
    WHEN ph IS NULL OR isnan(ph) THEN 'ph'
    WHEN sulphates IS NULL OR isnan(sulphates) THEN 'sulphates'
    WHEN alcohol IS NULL OR isnan(alcohol) THEN 'alcohol'
  END AS bad_column
  FROM t
)
SELECT table_name, assay_id, reason, bad_column FROM r WHERE reason IS NOT NULL

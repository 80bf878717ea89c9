-- What each resend changes: every delivery against the assay's previous delivery, per reading and grade.
WITH d AS (SELECT DISTINCT assay_id, delivery_no, CAST(fixed_acidity AS DOUBLE) AS fixed_acidity, CAST(volatile_acidity AS DOUBLE) AS volatile_acidity, CAST(citric_acid AS DOUBLE) AS citric_acid, CAST(residual_sugar AS DOUBLE) AS residual_sugar, CAST(chlorides AS DOUBLE) AS chlorides, CAST(free_sulfur_dioxide AS DOUBLE) AS free_sulfur_dioxide, CAST(total_sulfur_dioxide AS DOUBLE) AS total_sulfur_dioxide, CAST(density AS DOUBLE) AS density, CAST(ph AS DOUBLE) AS ph, CAST(sulphates AS DOUBLE) AS sulphates, CAST(alcohol AS DOUBLE) AS alcohol, CAST(quality AS DOUBLE) AS quality FROM incoming_assays),
p AS (
  SELECT *, lag(delivery_no) OVER w AS p_delivery_no,
    CAST(lag(fixed_acidity) OVER w AS DOUBLE) AS p_fixed_acidity,
    CAST(lag(volatile_acidity) OVER w AS DOUBLE) AS p_volatile_acidity,
    CAST(lag(citric_acid) OVER w AS DOUBLE) AS p_citric_acid,
    CAST(lag(residual_sugar) OVER w AS DOUBLE) AS p_residual_sugar,
    CAST(lag(chlorides) OVER w AS DOUBLE) AS p_chlorides,
    CAST(lag(free_sulfur_dioxide) OVER w AS DOUBLE) AS p_free_sulfur_dioxide,
    CAST(lag(total_sulfur_dioxide) OVER w AS DOUBLE) AS p_total_sulfur_dioxide,
    CAST(lag(density) OVER w AS DOUBLE) AS p_density,
    CAST(lag(ph) OVER w AS DOUBLE) AS p_ph,
    CAST(lag(sulphates) OVER w AS DOUBLE) AS p_sulphates,
    CAST(lag(alcohol) OVER w AS DOUBLE) AS p_alcohol,
    CAST(lag(quality) OVER w AS DOUBLE) AS p_quality
  FROM d WINDOW w AS (PARTITION BY assay_id ORDER BY delivery_no)
  QUALIFY p_delivery_no IS NOT NULL
), c AS (
  SELECT 'fixed_acidity' AS col, fixed_acidity IS DISTINCT FROM p_fixed_acidity AS changed, CASE WHEN fixed_acidity IS DISTINCT FROM p_fixed_acidity AND NOT isnan(fixed_acidity) AND NOT isnan(p_fixed_acidity) THEN abs(fixed_acidity - p_fixed_acidity) END AS size FROM p
  UNION ALL SELECT 'volatile_acidity' AS col, volatile_acidity IS DISTINCT FROM p_volatile_acidity AS changed, CASE WHEN volatile_acidity IS DISTINCT FROM p_volatile_acidity AND NOT isnan(volatile_acidity) AND NOT isnan(p_volatile_acidity) THEN abs(volatile_acidity - p_volatile_acidity) END AS size FROM p
  UNION ALL SELECT 'citric_acid' AS col, citric_acid IS DISTINCT FROM p_citric_acid AS changed, CASE WHEN citric_acid IS DISTINCT FROM p_citric_acid AND NOT isnan(citric_acid) AND NOT isnan(p_citric_acid) THEN abs(citric_acid - p_citric_acid) END AS size FROM p
  UNION ALL SELECT 'residual_sugar' AS col, residual_sugar IS DISTINCT FROM p_residual_sugar AS changed, CASE WHEN residual_sugar IS DISTINCT FROM p_residual_sugar AND NOT isnan(residual_sugar) AND NOT isnan(p_residual_sugar) THEN abs(residual_sugar - p_residual_sugar) END AS size FROM p
  UNION ALL SELECT 'chlorides' AS col, chlorides IS DISTINCT FROM p_chlorides AS changed, CASE WHEN chlorides IS DISTINCT FROM p_chlorides AND NOT isnan(chlorides) AND NOT isnan(p_chlorides) THEN abs(chlorides - p_chlorides) END AS size FROM p
  UNION ALL SELECT 'free_sulfur_dioxide' AS col, free_sulfur_dioxide IS DISTINCT FROM p_free_sulfur_dioxide AS changed, CASE WHEN free_sulfur_dioxide IS DISTINCT FROM p_free_sulfur_dioxide AND NOT isnan(free_sulfur_dioxide) AND NOT isnan(p_free_sulfur_dioxide) THEN abs(free_sulfur_dioxide - p_free_sulfur_dioxide) END AS size FROM p
  UNION ALL SELECT 'total_sulfur_dioxide' AS col, total_sulfur_dioxide IS DISTINCT FROM p_total_sulfur_dioxide AS changed, CASE WHEN total_sulfur_dioxide IS DISTINCT FROM p_total_sulfur_dioxide AND NOT isnan(total_sulfur_dioxide) AND NOT isnan(p_total_sulfur_dioxide) THEN abs(total_sulfur_dioxide - p_total_sulfur_dioxide) END AS size FROM p
  UNION ALL SELECT 'density' AS col, density IS DISTINCT FROM p_density AS changed, CASE WHEN density IS DISTINCT FROM p_density AND NOT isnan(density) AND NOT isnan(p_density) THEN abs(density - p_density) END AS size FROM p
  UNION ALL SELECT 'ph' AS col, ph IS DISTINCT FROM p_ph AS changed, CASE WHEN ph IS DISTINCT FROM p_ph AND NOT isnan(ph) AND NOT isnan(p_ph) THEN abs(ph - p_ph) END AS size FROM p
  UNION ALL SELECT 'sulphates' AS col, sulphates IS DISTINCT FROM p_sulphates AS changed, CASE WHEN sulphates IS DISTINCT FROM p_sulphates AND NOT isnan(sulphates) AND NOT isnan(p_sulphates) THEN abs(sulphates - p_sulphates) END AS size FROM p
  UNION ALL SELECT 'alcohol' AS col, alcohol IS DISTINCT FROM p_alcohol AS changed, CASE WHEN alcohol IS DISTINCT FROM p_alcohol AND NOT isnan(alcohol) AND NOT isnan(p_alcohol) THEN abs(alcohol - p_alcohol) END AS size FROM p
  UNION ALL SELECT 'quality' AS col, quality IS DISTINCT FROM p_quality AS changed, CASE WHEN quality IS DISTINCT FROM p_quality AND NOT isnan(quality) AND NOT isnan(p_quality) THEN abs(quality - p_quality) END AS size FROM p
)
SELECT col AS "column", CAST(count(*) AS BIGINT) AS n_resends, CAST(count(*) FILTER (WHERE changed) AS BIGINT) AS n_changed,
       avg(size) AS mean_abs_change, max(size) AS max_abs_change
FROM c GROUP BY col

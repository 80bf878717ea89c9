-- Rows per grade (NULL included) in each assay table, with the grade's share of its table.
WITH c AS (
  SELECT 'wine_assays' AS table_name, quality, count(*) AS n FROM wine_assays GROUP BY quality
  UNION ALL SELECT 'holdout_assays', quality, count(*) FROM holdout_assays GROUP BY quality
  UNION ALL SELECT 'incoming_assays', quality, count(*) FROM incoming_assays GROUP BY quality
)
SELECT table_name, quality, CAST(n AS BIGINT) AS n_rows, n / sum(n) OVER (PARTITION BY table_name) AS share FROM c

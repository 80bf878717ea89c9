-- Exactly repeated rows (all columns equal, NULL = NULL) and assay ids seen more than once, per table.
WITH c AS (
SELECT 'wine_assays' AS table_name,
       (SELECT count(*) FROM wine_assays) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM wine_assays)) AS n_distinct_rows,
       (SELECT count(*) FROM (SELECT assay_id FROM wine_assays GROUP BY assay_id HAVING count(*) > 1)) AS n_repeated_ids
  UNION ALL
SELECT 'holdout_assays' AS table_name,
       (SELECT count(*) FROM holdout_assays) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM holdout_assays)) AS n_distinct_rows,
       (SELECT count(*) FROM (SELECT assay_id FROM holdout_assays GROUP BY assay_id HAVING count(*) > 1)) AS n_repeated_ids
  UNION ALL
SELECT 'incoming_assays' AS table_name,
       (SELECT count(*) FROM incoming_assays) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM incoming_assays)) AS n_distinct_rows,
       (SELECT count(*) FROM (SELECT assay_id FROM incoming_assays GROUP BY assay_id HAVING count(*) > 1)) AS n_repeated_ids
)
SELECT table_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_distinct_rows AS BIGINT) AS n_distinct_rows,
       CAST(n_rows - n_distinct_rows AS BIGINT) AS n_repeated_rows, CAST(n_repeated_ids AS BIGINT) AS n_repeated_ids
FROM c

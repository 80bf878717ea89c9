-- Presence and type of every required column of the three assay tables, from the schemas only.
WITH req(table_name, col) AS (VALUES
    ('wine_assays', 'fixed_acidity'),
    ('wine_assays', 'volatile_acidity'),
    ('wine_assays', 'citric_acid'),
    ('wine_assays', 'residual_sugar'),
    ('wine_assays', 'chlorides'),
    ('wine_assays', 'free_sulfur_dioxide'),
    ('wine_assays', 'total_sulfur_dioxide'),
    ('wine_assays', 'density'),
    ('wine_assays', 'ph'),
    ('wine_assays', 'sulphates'),
    ('wine_assays', 'alcohol'),
    ('wine_assays', 'quality'),
    ('holdout_assays', 'fixed_acidity'),
    ('holdout_assays', 'volatile_acidity'),
    ('holdout_assays', 'citric_acid'),
    ('holdout_assays', 'residual_sugar'),
    ('holdout_assays', 'chlorides'),
    ('holdout_assays', 'free_sulfur_dioxide'),
    ('holdout_assays', 'total_sulfur_dioxide'),
    ('holdout_assays', 'density'),
    ('holdout_assays', 'ph'),
    ('holdout_assays', 'sulphates'),
    ('holdout_assays', 'alcohol'),
    ('holdout_assays', 'quality'),
    ('incoming_assays', 'fixed_acidity'),
    ('incoming_assays', 'volatile_acidity'),
    ('incoming_assays', 'citric_acid'),
    ('incoming_assays', 'residual_sugar'),
    ('incoming_assays', 'chlorides'),
    ('incoming_assays', 'free_sulfur_dioxide'),
    ('incoming_assays', 'total_sulfur_dioxide'),
    ('incoming_assays', 'density'),
    ('incoming_assays', 'ph'),
    ('incoming_assays', 'sulphates'),
    ('incoming_assays', 'alcohol'),
    ('incoming_assays', 'quality')
), c AS (SELECT table_name, column_name, data_type FROM information_schema.columns)
SELECT req.table_name, req.col AS "column", c.data_type IS NOT NULL AS present,
       CASE c.data_type WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float' WHEN 'INTEGER' THEN 'int'
         WHEN 'BIGINT' THEN 'bigint' WHEN 'SMALLINT' THEN 'smallint' WHEN 'TINYINT' THEN 'tinyint'
         WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(c.data_type) END AS spark_type,
       coalesce(CASE WHEN req.col = 'quality' THEN c.data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT')
                     ELSE c.data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE')
                          OR c.data_type LIKE 'DECIMAL%' END, false) AS ok
FROM req LEFT JOIN c ON c.table_name = req.table_name AND c.column_name = req.col

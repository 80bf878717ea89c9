-- The explicit eleven-feature selection and the default one (every training column but the grade,
-- in table order), each column marked usable when it is numeric.
WITH explicit(feature, position) AS (VALUES
    ('fixed_acidity', 1),
    ('volatile_acidity', 2),
    ('citric_acid', 3),
    ('residual_sugar', 4),
    ('chlorides', 5),
    ('free_sulfur_dioxide', 6),
    ('total_sulfur_dioxide', 7),
    ('density', 8),
    ('ph', 9),
    ('sulphates', 10),
    ('alcohol', 11)
), c AS (
  SELECT column_name, data_type, ordinal_position FROM information_schema.columns WHERE table_name = 'wine_assays'
), numeric AS (
  SELECT column_name, data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE')
                      OR data_type LIKE 'DECIMAL%' AS usable
  FROM c
)
SELECT 'explicit' AS selection, CAST(e.position AS INTEGER) AS position, e.feature, n.usable
FROM explicit e JOIN numeric n ON n.column_name = e.feature
UNION ALL
SELECT 'default', CAST(row_number() OVER (ORDER BY c.ordinal_position) AS INTEGER), c.column_name, n.usable
FROM c JOIN numeric n USING (column_name)
WHERE c.column_name <> 'quality'

-- The delivery with the greatest delivery_no of every incoming assay (copies are identical).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY assay_id ORDER BY delivery_no DESC) AS rn FROM incoming_assays
) WHERE rn = 1

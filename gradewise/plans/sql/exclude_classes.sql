-- Training rows kept for fitting: grade present and not 3.
SELECT assay_id, quality FROM wine_assays WHERE quality IS NOT NULL AND quality <> 3

SELECT layout, sample_id, source_file, source_row,
    row_number() OVER (PARTITION BY layout ORDER BY source_file, source_row, sample_id)
        AS sample_row
FROM {{sheet_rows}} AS sheet
LEFT JOIN (SELECT layout, sample_id, true AS is_due FROM {{samples_standardized}}) AS due
    USING (layout, sample_id)
WHERE is_due OR layout IN ('2006', '2007')
QUALIFY is_due

SELECT 'empty' AS dialect, subject_id, capture_id, year, vial_number,
    nullif(trim(vial_id, ' ' || chr(9)), '') AS vial_id, sample_time,
    nullif(trim(comments, ' ' || chr(9)), '') AS comments
FROM vial_records
UNION ALL
SELECT 'na', * FROM {{cleaned_vial_records}}

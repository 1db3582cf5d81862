SELECT subject_id, capture_id, year, vial_number,
    nullif(nullif(trim(vial_id, ' ' || chr(9)), ''), 'NA') AS vial_id, sample_time,
    nullif(nullif(trim(comments, ' ' || chr(9)), ''), 'NA') AS comments
FROM vial_records

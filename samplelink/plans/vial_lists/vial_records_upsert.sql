SELECT subject_id, capture_id, year, vial_number, vial_id, sample_time, comments
FROM vial_records
WHERE capture_id IS NOT NULL AND vial_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY capture_id, vial_number
    ORDER BY delivered_at DESC NULLS LAST, vial_id NULLS LAST, sample_time NULLS LAST,
        year NULLS LAST, subject_id NULLS LAST, comments NULLS LAST
) = 1

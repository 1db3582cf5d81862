SELECT layout, sample_id, capture_id, subject_id,
    (capture_date - sample_date)::INTEGER AS day_offset,
    count(*) OVER (PARTITION BY layout, sample_id) AS fit_count
FROM {{report_unmatched}} AS samples JOIN captures USING (grid, tag_left, tag_right)
WHERE subject_id IS NOT NULL AND abs(capture_date - sample_date) BETWEEN 1 AND 3
QUALIFY row_number() OVER (
    PARTITION BY layout, sample_id ORDER BY abs(day_offset), capture_date, capture_id
) = 1

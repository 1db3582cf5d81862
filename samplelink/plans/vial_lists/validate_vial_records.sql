WITH cited AS (
    SELECT capture_id, subject_id, capture_date FROM captures
    UNION ALL
    SELECT capture_id, subject_id, capture_date FROM captures_2012
    ANTI JOIN captures USING (capture_id)
)
SELECT v.subject_id, v.capture_id, v.year, v.vial_number, v.vial_id, v.sample_time, v.comments,
    c.subject_id AS capture_subject_id, year(c.capture_date)::INT AS capture_year,
    CASE WHEN v.capture_id IS NULL THEN 'no_capture'
         WHEN c.capture_id IS NULL THEN 'unknown_capture'
         WHEN v.subject_id != c.subject_id THEN 'other_subject'
         WHEN v.year != year(c.capture_date) THEN 'other_year'
         ELSE 'ok' END AS status
FROM vial_records v LEFT JOIN cited c ON v.capture_id = c.capture_id

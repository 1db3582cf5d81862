SELECT grid, capture_date, count(*) AS capture_count,
    count(*) FILTER (contains(lower(comments), 'pv') OR contains(comments, 'Scat H'))
        AS vial_note_count,
    count(*) - count(subject_id) AS no_subject_count,
    count(*) FILTER (entered_at::DATE - capture_date > 7) AS late_count
FROM captures
WHERE capture_date IS NOT NULL
GROUP BY grid, capture_date

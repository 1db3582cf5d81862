SELECT * EXCLUDE (entered_at), year(capture_date)::INTEGER AS capture_year
FROM captures
WHERE subject_id IS NOT NULL AND year(capture_date) >= 2006

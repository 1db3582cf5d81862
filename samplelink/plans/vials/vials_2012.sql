SELECT subject_id, capture_id, 2012 AS year, 1 AS vial_number, vial_id,
    clock_text::INTEGER AS sample_time, comments
FROM captures_2012 JOIN {{normalize_clock}} AS clocks USING (capture_id)
WHERE year(capture_date) = 2012 AND vial_id != ''

SELECT subject_id, capture_id, year(capture_date)::INTEGER AS year, vial_number,
    CASE vial_number WHEN 1 THEN first_id ELSE second_id END AS vial_id, sample_time, comments
FROM (SELECT *, unnest([1, 2]) AS vial_number FROM captures) AS slots
LEFT JOIN {{extract_marked_vials}} AS found USING (capture_id)
WHERE year(capture_date) BETWEEN 2014 AND 2017
    AND (contains(lower(comments), 'pv') OR contains(comments, 'Scat H'))
    AND (vial_number = 1 OR second_id IS NOT NULL)

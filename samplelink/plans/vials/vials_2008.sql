SELECT subject_id, capture_id, 2008 AS year, vial_number,
    CASE vial_number WHEN 1 THEN first_id ELSE second_id END AS vial_id, sample_time, comments
FROM captures
JOIN (SELECT *, unnest([1, 2]) AS vial_number FROM {{extract_bare_vials}}) AS found
    USING (capture_id)
WHERE year(capture_date) = 2008 AND vial_number <= id_count

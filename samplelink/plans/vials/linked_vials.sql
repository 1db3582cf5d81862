SELECT layout, sample_id, c.subject_id, capture_id, year(capture_date)::INTEGER AS year,
    1 AS vial_number, vial_id, sample_time,
    CASE layout WHEN '2007' THEN c.comments ELSE s.comments END AS comments
FROM {{samples_standardized}} AS s
JOIN {{link_decisions}} AS d USING (layout, sample_id)
JOIN captures AS c USING (capture_id)

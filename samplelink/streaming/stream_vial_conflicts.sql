SELECT vial_id, count(*) AS record_count,
    count(DISTINCT [year]) > 1 OR count(DISTINCT [comments]) > 1 AS problem_duplicate,
    min(capture_id) AS first_capture_id
FROM {{cleaned_vial_records}}
GROUP BY vial_id

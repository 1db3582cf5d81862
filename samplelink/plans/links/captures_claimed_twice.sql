SELECT capture_id, subject_id, count(*) AS sample_count, count(DISTINCT vial_id) AS vial_count,
    count(DISTINCT sample_time) AS time_count, max(candidate_count) > 1 AS has_rival
FROM {{samples_standardized}} AS samples
JOIN {{link_decisions}} AS decisions USING (layout, sample_id)
WHERE capture_id IS NOT NULL
GROUP BY capture_id, subject_id
HAVING count(*) > 1

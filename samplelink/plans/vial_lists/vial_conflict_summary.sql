SELECT vial_id, count(*) AS row_count, count(*) - count(sample_time) AS untimed_count,
    count(DISTINCT [year]) AS year_count, count(DISTINCT [comments]) AS comment_count,
    count(DISTINCT [subject_id]) AS subject_count, count(DISTINCT [capture_id]) AS capture_count,
    CASE
        WHEN year_count > 1 THEN 'year'
        WHEN count(DISTINCT [replace(lower(comments), ' ', '')]) > 1 THEN 'comment'
        WHEN comment_count > 1 THEN 'spelling'
        WHEN subject_count > 1 THEN 'subject'
        ELSE 'harmless'
    END AS conflict_kind,
    row_number() OVER (ORDER BY vial_id NULLS LAST) AS list_position
FROM {{cleaned_vial_records}}
GROUP BY vial_id
HAVING count(*) > 1

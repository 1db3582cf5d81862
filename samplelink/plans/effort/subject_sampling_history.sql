WITH dated AS (
    SELECT v.vial_id, v.subject_id, capture_id,
        CASE v.year WHEN 2012 THEN other.capture_date ELSE c.capture_date END AS capture_date,
        sample_time
    FROM {{vials_final}} AS v
    LEFT JOIN captures AS c USING (capture_id)
    LEFT JOIN captures_2012 AS other USING (capture_id)
    WHERE v.subject_id IS NOT NULL AND v.vial_id IS NOT NULL AND NOT problem_duplicate
)
SELECT *, row_number() OVER life::INTEGER AS vial_sequence,
    (capture_date - lag(capture_date) OVER life)::INTEGER AS days_since_previous,
    count(*) OVER (
        PARTITION BY subject_id ORDER BY capture_date
        RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW
    ) AS vials_in_30_days
FROM dated
WINDOW life AS (PARTITION BY subject_id ORDER BY capture_date, sample_time NULLS LAST, vial_id)

SELECT *,
    count(DISTINCT [year]) OVER same_id > 1 OR count(DISTINCT [comments]) OVER same_id > 1
        AS problem_duplicate
FROM {{cleaned_vial_records}}
WINDOW same_id AS (PARTITION BY vial_id)
QUALIFY problem_duplicate OR row_number() OVER (
    PARTITION BY vial_id
    ORDER BY capture_id NULLS LAST, vial_number NULLS LAST, sample_time NULLS LAST,
        subject_id NULLS LAST
) = 1

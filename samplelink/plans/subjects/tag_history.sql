WITH runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY subject_id ORDER BY capture_date, capture_id) AS place,
        place - row_number() OVER (
            PARTITION BY subject_id, tag_left, tag_right ORDER BY capture_date, capture_id
        ) AS run
    FROM {{cleaned_tags}}
    WHERE subject_id IS NOT NULL AND capture_date IS NOT NULL
        AND tag_left IS NOT NULL AND tag_right IS NOT NULL
)
SELECT subject_id, row_number() OVER life::INTEGER AS period_number, tag_left, tag_right,
    min(capture_date) AS first_date, max(capture_date) AS last_date, count(*) AS capture_count,
    lead(min(capture_date)) OVER life AS replaced_on
FROM runs
GROUP BY subject_id, tag_left, tag_right, run
WINDOW life AS (PARTITION BY subject_id ORDER BY min(place))

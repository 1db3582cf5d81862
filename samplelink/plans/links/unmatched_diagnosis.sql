WITH samples AS {{report_unmatched}},
related AS (
    SELECT layout, sample_id, s.grid = c.grid AS same_grid, sample_date = capture_date AS same_date,
        subject_id
    FROM samples AS s JOIN captures AS c USING (tag_left)
    UNION ALL
    SELECT layout, sample_id, s.grid = c.grid, sample_date = capture_date, subject_id
    FROM samples AS s JOIN captures AS c USING (tag_right)
), seen AS (
    SELECT layout, sample_id,
        bool_or(same_grid AND same_date AND subject_id IS NULL) AS without_subject,
        bool_or(same_grid AND same_date) AS there_and_then,
        bool_or(same_date) AS that_day,
        bool_or(same_grid) AS there
    FROM related
    GROUP BY layout, sample_id
)
SELECT layout, sample_id, CASE
    WHEN sample_date IS NULL
        OR NOT list_contains(string_split(layout, '_'), year(sample_date)::VARCHAR)
        THEN 'outside_period'
    WHEN tag_left IS NULL AND tag_right IS NULL THEN 'no_tags'
    WHEN without_subject THEN 'no_subject'
    WHEN there_and_then THEN 'other_details'
    WHEN EXISTS (
        FROM captures AS c
        WHERE c.grid = s.grid AND c.capture_date = s.sample_date
            AND c.tag_left = s.tag_right AND c.tag_right = s.tag_left
    ) THEN 'swapped_tags'
    WHEN that_day THEN 'other_grid'
    WHEN there THEN 'other_date'
    ELSE 'unknown_tags'
END AS reason
FROM samples AS s LEFT JOIN seen USING (layout, sample_id)

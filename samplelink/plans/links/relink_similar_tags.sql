WITH samples AS (
    SELECT layout, sample_id, grid, sample_date AS capture_date,
        upper(trim(tag_left, ' ')) AS l, upper(trim(tag_right, ' ')) AS r
    FROM {{report_unmatched}}
    WHERE regexp_full_match(tag_left, ' *[A-Za-z]+\d+ *')
        AND regexp_full_match(tag_right, ' *[A-Za-z]+\d+ *')
), compared AS (
    SELECT layout, sample_id, capture_id, subject_id,
        levenshtein(l, tag_left) + levenshtein(r, tag_right) AS straight,
        levenshtein(l, tag_right) + levenshtein(r, tag_left) AS crossed
    FROM samples JOIN {{cleaned_tags}} AS tagged USING (grid, capture_date)
    WHERE subject_id IS NOT NULL
)
SELECT layout, sample_id, capture_id, subject_id,
    least(straight, crossed)::INTEGER AS tag_distance, crossed < straight AS is_swapped,
    count(*) OVER (PARTITION BY layout, sample_id) AS fit_count
FROM compared
WHERE tag_distance <= 2
QUALIFY row_number() OVER (
    PARTITION BY layout, sample_id ORDER BY tag_distance, is_swapped, capture_id
) = 1

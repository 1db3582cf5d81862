WITH proposals AS (
    SELECT '2006' AS layout, sample_id, capture_id, subject_id, 'comment' AS slip, 0 AS gravity
    FROM {{relink_similar_comments}}
    UNION ALL
    SELECT layout, sample_id, capture_id, subject_id, 'tags', if(tag_distance = 0, 1, 3)
    FROM {{relink_similar_tags}}
    UNION ALL
    SELECT layout, sample_id, capture_id, subject_id, 'date', 2 FROM {{relink_nearest_date}}
), best AS (
    SELECT *, count(DISTINCT capture_id) OVER (PARTITION BY layout, sample_id) > 1 AS is_disputed
    FROM proposals
    QUALIFY row_number() OVER (PARTITION BY layout, sample_id ORDER BY gravity) = 1
)
SELECT layout, sample_id, source_file, source_row, vial_id, reason, slip, capture_id, subject_id,
    is_disputed
FROM {{unmatched_diagnosis}} AS diagnosed
JOIN {{sheet_rows}} AS sheet USING (layout, sample_id)
LEFT JOIN best USING (layout, sample_id)

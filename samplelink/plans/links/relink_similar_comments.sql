WITH compared AS (
    SELECT sample_id, capture_id, subject_id,
        [lower(word) FOR word IN regexp_extract_all(s.comments, '[A-Za-z0-9]+')] AS copied,
        [lower(word) FOR word IN regexp_extract_all(c.comments, '[A-Za-z0-9]+')] AS noted
    FROM {{report_unmatched}} AS s
    JOIN captures AS c ON s.sample_date = c.capture_date AND s.grid IS NOT DISTINCT FROM c.grid
        AND s.tag_left IS NOT DISTINCT FROM c.tag_left
        AND s.tag_right IS NOT DISTINCT FROM c.tag_right
    WHERE layout = '2006' AND subject_id IS NOT NULL
)
SELECT sample_id, capture_id, subject_id,
    len(list_distinct(list_intersect(copied, noted)))
        / nullif(len(list_distinct(copied || noted)), 0) AS similarity
FROM compared
WHERE similarity >= 0.5
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY similarity DESC, capture_id) = 1

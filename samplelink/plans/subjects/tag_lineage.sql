WITH RECURSIVE sightings AS (
    SELECT *, min(capture_date) OVER (PARTITION BY tag) AS debut
    FROM {{tag_sightings}}
    WHERE subject_id IS NOT NULL AND capture_date IS NOT NULL
), replacements AS (
    SELECT lag(tag) OVER worn AS old_tag, tag AS next_tag, capture_date, capture_id, ear
    FROM sightings
    WINDOW worn AS (PARTITION BY subject_id, ear ORDER BY capture_date, capture_id)
    QUALIFY debut > lag(debut) OVER worn
), steps AS (
    SELECT old_tag, next_tag
    FROM replacements
    QUALIFY row_number() OVER (
        PARTITION BY old_tag ORDER BY capture_date DESC, capture_id DESC, ear DESC
    ) = 1
), walked AS (
    SELECT DISTINCT tag, tag AS reached, 0 AS hops FROM sightings
    UNION ALL
    SELECT tag, next_tag, hops + 1 FROM walked JOIN steps ON reached = old_tag
)
SELECT tag, next_tag, arg_max(reached, hops) AS current_tag, max(hops) AS hop_count
FROM walked LEFT JOIN steps ON tag = old_tag
GROUP BY tag, next_tag

WITH corrected AS {{captures_apply_edits}},
earlier AS {{comment_vials}},
later AS (WITH captures AS (FROM corrected) FROM {{comment_vials}})
SELECT CASE WHEN earlier.capture_id IS NULL THEN 'added' ELSE 'changed' END AS change_kind,
    differing.*, earlier.vial_id AS old_vial_id
FROM (FROM later EXCEPT FROM earlier) AS differing
LEFT JOIN earlier
    ON earlier.capture_id = differing.capture_id AND earlier.vial_number = differing.vial_number
UNION ALL
SELECT 'removed', *, vial_id FROM earlier ANTI JOIN later USING (capture_id, vial_number)

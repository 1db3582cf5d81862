WITH corrected AS {{captures_apply_edits}},
earlier AS {{link_decisions}},
later AS (WITH captures AS (FROM corrected) FROM {{link_decisions}})
SELECT layout, sample_id,
    earlier.capture_id AS old_capture_id, later.capture_id AS new_capture_id,
    earlier.subject_id AS old_subject_id, later.subject_id AS new_subject_id,
    earlier.match_rule AS old_match_rule, later.match_rule AS new_match_rule
FROM earlier JOIN later USING (layout, sample_id)
WHERE old_capture_id IS DISTINCT FROM new_capture_id
    OR old_subject_id IS DISTINCT FROM new_subject_id
    OR old_match_rule != new_match_rule

WITH sightings AS {{tag_sightings}},
proposals AS (
    SELECT asked.capture_id, seen.subject_id AS proposed_subject_id,
        seen.capture_id AS evidence_capture_id,
        (asked.capture_date - seen.capture_date)::INTEGER AS days_before
    FROM sightings AS asked JOIN sightings AS seen USING (tag)
    WHERE asked.subject_id IS NULL AND seen.subject_id IS NOT NULL
        AND seen.capture_date <= asked.capture_date
    QUALIFY row_number() OVER (
        PARTITION BY asked.capture_id ORDER BY seen.capture_date DESC, seen.capture_id
    ) = 1
)
SELECT capture_id, proposed_subject_id, evidence_capture_id, days_before
FROM captures LEFT JOIN proposals USING (capture_id)
WHERE subject_id IS NULL

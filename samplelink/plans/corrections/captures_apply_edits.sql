WITH deciding AS (
    SELECT * FROM capture_edits
    WHERE capture_id IS NOT NULL AND edited_at IS NOT NULL AND edit_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY capture_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT * EXCLUDE (entered_at), NULL::BIGINT AS last_edit_id
FROM captures ANTI JOIN deciding USING (capture_id)
UNION ALL BY NAME
SELECT * EXCLUDE (edit_id, edited_at, edit_kind), edit_id AS last_edit_id
FROM deciding
WHERE edit_kind = 'upsert'

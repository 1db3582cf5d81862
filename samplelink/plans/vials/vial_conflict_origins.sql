WITH records AS (
    SELECT *, 'captures' AS source_table FROM {{comment_vials}}
    UNION ALL BY NAME
    SELECT *, 'captures_2012' AS source_table FROM {{vials_2012}}
    UNION ALL BY NAME
    SELECT linked.subject_id, linked.capture_id, year, piece.vial_number, piece.vial_id,
        sample_time, linked.comments, 'sheet_' || layout AS source_table, source_file, source_row,
        match_rule
    FROM {{linked_vials}} AS linked
    JOIN {{split_vial_ids}} AS piece USING (layout, sample_id)
    JOIN {{sheet_rows}} AS sheet USING (layout, sample_id)
    JOIN {{link_decisions}} AS decisions USING (layout, sample_id)
), cleaned AS (
    SELECT * REPLACE (
        nullif(nullif(trim(vial_id, ' ' || chr(9)), ''), 'NA') AS vial_id,
        nullif(nullif(trim(comments, ' ' || chr(9)), ''), 'NA') AS comments
    )
    FROM records
)
SELECT * FROM cleaned
WHERE vial_id IN (SELECT vial_id FROM {{vials_deduplicated}} WHERE problem_duplicate)

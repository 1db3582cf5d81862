WITH classed AS (
    SELECT layout, source_file, vial_id, CASE
        WHEN match_rule IS NULL THEN 'ineligible'
        WHEN match_rule IN ('unmatched', 'pruned', 'violation') THEN match_rule
        WHEN vial_id IS NULL OR contains(lower(vial_id), 'no') THEN 'placeholder'
        ELSE 'kept'
    END AS fate
    FROM {{sheet_rows}} AS sheet
    LEFT JOIN {{link_decisions}} AS decisions USING (layout, sample_id)
)
SELECT layout, source_file, count(*) AS sheet_rows,
    count(*) FILTER (fate = 'ineligible') AS ineligible_rows,
    count(*) FILTER (fate = 'unmatched') AS unmatched_rows,
    count(*) FILTER (fate = 'pruned') AS pruned_rows,
    count(*) FILTER (fate = 'violation') AS violation_rows,
    count(*) FILTER (fate = 'placeholder') AS placeholder_rows,
    count(*) FILTER (fate = 'kept') AS kept_rows,
    coalesce(sum(len(string_split(vial_id, ','))) FILTER (fate = 'kept'), 0)::BIGINT AS vial_rows
FROM classed
GROUP BY layout, source_file

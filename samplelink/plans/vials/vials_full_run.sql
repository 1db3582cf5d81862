WITH published AS (
    SELECT 'vials_database' AS output_name, sample_time FROM {{vials_database}}
    UNION ALL SELECT 'report_unmatched', sample_time FROM {{report_unmatched}}
    UNION ALL SELECT 'report_ambiguous', sample_time FROM {{report_ambiguous}}
    UNION ALL SELECT 'vials_external', sample_time FROM {{vials_external}}
    UNION ALL SELECT 'vials_combined', sample_time FROM {{vials_combined}}
    UNION ALL SELECT 'vials_deduplicated', sample_time FROM {{vials_deduplicated}}
    UNION ALL SELECT 'vials_final', sample_time FROM {{vials_final}}
), outputs AS (
    SELECT unnest([
        'vials_database', 'report_unmatched', 'report_ambiguous', 'vials_external',
        'vials_combined', 'vials_deduplicated', 'vials_final'
    ]) AS output_name
)
SELECT outputs.output_name, count(published.output_name) AS row_count,
    count(sample_time) AS timed_rows
FROM outputs LEFT JOIN published ON outputs.output_name = published.output_name
GROUP BY outputs.output_name

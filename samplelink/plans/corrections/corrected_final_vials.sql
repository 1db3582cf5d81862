WITH corrected AS {{captures_apply_edits}}, combined AS (
    WITH captures AS (FROM corrected), links AS (
        SELECT layout, sample_id, capture_id FROM {{apply_link_reviews}}
        UNION ALL
        SELECT layout, sample_id, capture_id FROM {{link_decisions}} WHERE layout IN ('2006', '2007')
    )
    SELECT * FROM (WITH vial_records AS {{vials_database}} FROM {{cleaned_vial_records}})
    UNION ALL
    SELECT c.subject_id, capture_id, year(capture_date)::INTEGER, piece.vial_number, piece.vial_id,
        sample_time, CASE layout WHEN '2007' THEN c.comments ELSE s.comments END
    FROM {{samples_standardized}} AS s
    JOIN links USING (layout, sample_id)
    JOIN captures AS c USING (capture_id)
    JOIN {{split_vial_ids}} AS piece USING (layout, sample_id)
), deduplicated AS (WITH vial_records AS (FROM combined) FROM {{deduplicate_vial_records}})
SELECT * EXCLUDE (time_guessed)
FROM (WITH vial_records AS (FROM deduplicated) FROM {{filled_vial_records}})

WITH ruled AS (
    SELECT layout, sample_id, min(match_tier) AS match_tier, count(*) AS candidates,
        CASE
            WHEN count(*) = 1 THEN 'unique'
            WHEN layout IN ('2006', '2007') THEN CASE count(*) FILTER (remains)
                WHEN 0 THEN 'pruned' WHEN 1 THEN 'keyword' ELSE 'violation' END
            WHEN count(*) FILTER (same_location) = 1 THEN 'location'
            WHEN count(*) FILTER (same_comment) = 1 THEN 'comment'
            WHEN count(*) FILTER (same_weight) = 1 THEN 'weight'
            WHEN count(*) FILTER (not_excluded) = 1 THEN 'exclusion'
            ELSE 'fallback'
        END AS ruling,
        CASE ruling
            WHEN 'unique' THEN min(capture_id)
            WHEN 'keyword' THEN min(capture_id) FILTER (remains)
            WHEN 'location' THEN min(capture_id) FILTER (same_location)
            WHEN 'comment' THEN min(capture_id) FILTER (same_comment)
            WHEN 'weight' THEN min(capture_id) FILTER (same_weight)
            WHEN 'exclusion' THEN min(capture_id) FILTER (not_excluded)
            WHEN 'fallback' THEN min(capture_id)
        END AS chosen_id
    FROM {{tested_candidates}}
    GROUP BY layout, sample_id
)
SELECT layout, sample_id, coalesce(ruling, 'unmatched') AS match_rule, match_tier,
    coalesce(candidates, 0) AS candidate_count, capture_id, subject_id
FROM {{samples_standardized}} AS samples
LEFT JOIN ruled USING (layout, sample_id)
LEFT JOIN captures ON capture_id = chosen_id

SELECT layout, sample_id, pair.capture_id, pair.match_tier,
    same_location, same_comment, same_weight, not_excluded,
    pair.capture_id = decision.capture_id AS is_chosen,
    NOT is_chosen AND (
        same_location AND sum(same_location::INTEGER) OVER own = 1
        OR same_comment AND sum(same_comment::INTEGER) OVER own = 1
        OR same_weight AND sum(same_weight::INTEGER) OVER own = 1
        OR not_excluded AND sum(not_excluded::INTEGER) OVER own = 1
    ) AS is_rival
FROM {{tested_candidates}} AS pair
JOIN {{link_decisions}} AS decision USING (layout, sample_id)
WHERE layout IN ('2009_2011', '2010') AND pair.candidate_count > 1
WINDOW own AS (PARTITION BY layout, sample_id)

WITH per_sample AS (
    SELECT layout, sample_id,
        count(capture_id) AS "day",
        count(*) FILTER (same_left) AS left_tag,
        count(*) FILTER (same_right) AS right_tag,
        count(*) FILTER (same_left AND same_right) AS both_tags
    FROM {{samples_standardized}} AS samples
    LEFT JOIN {{same_day_pairs}} AS pairs USING (layout, sample_id)
    GROUP BY layout, sample_id
)
SELECT layout, key_name, sum(pairs)::BIGINT AS pair_count,
    count(*) FILTER (pairs > 0) AS reached_samples,
    count(*) FILTER (pairs = 1) AS unique_samples,
    max(pairs) AS max_candidates
FROM per_sample UNPIVOT (pairs FOR key_name IN ("day", left_tag, right_tag, both_tags))
GROUP BY layout, key_name

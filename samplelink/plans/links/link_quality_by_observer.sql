SELECT s.grid, s.obs, count(*) AS sample_count,
    count(*) FILTER (match_rule = 'unmatched') AS unmatched_count,
    count(*) FILTER (match_tier IN (2, 3)) AS one_tag_count,
    count(*) FILTER (match_rule = 'fallback') AS fallback_count,
    count(c.capture_id) FILTER (
        NOT coalesce(s.tag_left = c.tag_left, false)
        AND NOT coalesce(s.tag_right = c.tag_right, false)
    ) AS tagless_count,
    avg(abs(weight - wgt)) AS weight_gap_mean
FROM {{samples_standardized}} AS s
JOIN {{link_decisions}} AS d USING (layout, sample_id)
LEFT JOIN captures AS c ON c.capture_id = d.capture_id
WHERE layout IN ('2009_2011', '2010')
GROUP BY s.grid, s.obs

SELECT layout, coalesce(match_tier, 0) AS match_tier, match_rule, count(*) AS sample_count,
    count(*) / sum(count(*)) OVER (PARTITION BY layout) AS layout_share,
    count(verdict) AS reviewed_count, avg(verdict::INTEGER) AS confirmed_share
FROM {{link_decisions}} AS decisions
LEFT JOIN {{latest_verdicts}} AS verdicts USING (layout, sample_id, capture_id)
GROUP BY 1, 2, 3

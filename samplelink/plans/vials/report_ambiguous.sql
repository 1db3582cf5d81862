SELECT samples.*, candidates.capture_id, candidates.subject_id
FROM {{samples_standardized}} AS samples
JOIN {{link_decisions}} AS decisions USING (layout, sample_id)
JOIN {{link_candidates}} AS candidates USING (layout, sample_id)
WHERE match_rule = 'fallback'

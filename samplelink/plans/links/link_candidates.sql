SELECT layout, sample_id, capture_id, subject_id, match_tier, candidate_count
FROM {{tested_candidates}}

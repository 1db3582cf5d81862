SELECT sample_id, capture_id, subject_id, sample_date AS capture_date, vial_id
FROM {{link_candidates}} AS candidates JOIN sheet_2010 USING (sample_id)
WHERE layout = '2010' AND match_tier = 1

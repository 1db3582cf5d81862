SELECT * FROM {{samples_standardized}} AS samples
ANTI JOIN {{link_candidates}} AS candidates USING (layout, sample_id)

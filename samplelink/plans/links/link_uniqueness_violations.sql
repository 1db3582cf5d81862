SELECT layout, sample_id, capture_id, subject_id,
    count(*) OVER (PARTITION BY layout, sample_id) AS remaining_count
FROM {{tested_candidates}}
WHERE layout IN ('2006', '2007') AND remains
QUALIFY remaining_count > 1

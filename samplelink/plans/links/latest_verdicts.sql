SELECT layout, sample_id, capture_id, is_match AS verdict
FROM link_reviews
WHERE is_match IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY layout, sample_id, capture_id ORDER BY review_id DESC) = 1

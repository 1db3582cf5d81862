-- Every sample with every usable capture of its block, and what the two agree on.
SELECT s.layout, sample_id, capture_id, subject_id, c.comments AS noted,
    s.tag_left IS NOT DISTINCT FROM c.tag_left AS same_left,
    s.tag_right IS NOT DISTINCT FROM c.tag_right AS same_right,
    coalesce(s.locx = c.locx AND s.locy = c.locy, false) AS same_location,
    coalesce(s.comments = c.comments, false) AS same_text,
    coalesce(s.weight = c.wgt, false) AS same_weight
FROM {{samples_standardized}} AS s
JOIN {{usable_captures}} AS c
    ON s.layout = c.layout AND s.sample_date = c.capture_date
    AND s.grid IS NOT DISTINCT FROM c.grid
WHERE s.layout IN ('2006', '2007') OR s.obs IS NOT DISTINCT FROM c.obs

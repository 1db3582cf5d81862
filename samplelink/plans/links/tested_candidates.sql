WITH tiered AS (
    SELECT *, CASE
        WHEN layout = '2006'
            THEN CASE WHEN same_left AND same_right AND same_text AND noted != '' THEN 1 END
        WHEN same_left AND same_right THEN 1
        WHEN same_left THEN 2
        WHEN same_right THEN 3
    END AS match_tier
    FROM {{same_day_pairs}}
), strictest AS (
    SELECT * FROM tiered
    QUALIFY match_tier = min(match_tier) OVER (PARTITION BY layout, sample_id)
)
SELECT *, count(*) OVER (PARTITION BY layout, sample_id) AS candidate_count,
    match_tier = 1 AND same_text AS same_comment,
    match_tier = 1 AND coalesce(NOT regexp_matches(lower(noted), 'releas|escape|handle'), false)
        AS not_excluded,
    layout = '2006' OR coalesce(NOT regexp_matches(noted, 'handled|hndld'), false) AS remains
FROM strictest

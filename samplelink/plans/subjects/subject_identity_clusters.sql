WITH RECURSIVE worn AS (
    SELECT DISTINCT subject_id, tag FROM {{tag_sightings}} WHERE subject_id IS NOT NULL
), reached AS (
    SELECT subject_id, subject_id AS origin FROM captures WHERE subject_id IS NOT NULL
    UNION
    SELECT there.subject_id, origin
    FROM reached JOIN worn AS here USING (subject_id) JOIN worn AS there USING (tag)
    WHERE origin < there.subject_id
), clustered AS (
    SELECT subject_id, min(origin) AS cluster_id FROM reached GROUP BY subject_id
)
SELECT DISTINCT subject_id, cluster_id,
    count(DISTINCT subject_id) OVER (PARTITION BY cluster_id) AS cluster_size,
    count(DISTINCT tag) OVER (PARTITION BY cluster_id) AS cluster_tags
FROM clustered LEFT JOIN worn USING (subject_id)

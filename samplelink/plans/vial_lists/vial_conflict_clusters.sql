WITH RECURSIVE uses AS (
    SELECT DISTINCT capture_id, upper(trim(vial_id, ' ' || chr(9))) AS vial_id
    FROM vial_records
    WHERE capture_id IS NOT NULL AND regexp_full_match(vial_id, '[ \t]*[A-Za-z]+\d+[ \t]*')
), reached AS (
    SELECT capture_id, capture_id AS origin FROM uses
    UNION
    SELECT there.capture_id, origin
    FROM reached JOIN uses AS here USING (capture_id) JOIN uses AS there USING (vial_id)
    WHERE origin < there.capture_id
), clustered AS (
    SELECT capture_id, min(origin) AS cluster_id FROM reached GROUP BY capture_id
)
SELECT DISTINCT vial_id, cluster_id,
    count(DISTINCT vial_id) OVER (PARTITION BY cluster_id) AS cluster_vials,
    count(DISTINCT capture_id) OVER (PARTITION BY cluster_id) AS cluster_captures
FROM uses JOIN clustered USING (capture_id)
QUALIFY cluster_captures > 1

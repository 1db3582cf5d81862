WITH earlier AS {{vials_final}}, later AS {{corrected_final_vials}}
SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS old_count,
    count(*) FILTER (is_new) AS new_count
FROM (SELECT *, false AS is_new FROM earlier UNION ALL BY NAME SELECT *, true AS is_new FROM later)
GROUP BY ALL
HAVING old_count != new_count

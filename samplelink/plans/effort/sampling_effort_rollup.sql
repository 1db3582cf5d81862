WITH joined AS (
    SELECT capture_id, captures.subject_id, grid, year(capture_date)::INTEGER AS year, vial_id
    FROM captures
    LEFT JOIN (FROM {{vials_final}} WHERE vial_id IS NOT NULL AND NOT problem_duplicate) AS usable
        USING (capture_id)
)
SELECT CASE grouping(grid, year) WHEN 0 THEN 'grid_year' WHEN 1 THEN 'grid' ELSE 'total' END
        AS grain,
    grid, year,
    count(DISTINCT capture_id) AS capture_count,
    count(DISTINCT capture_id) FILTER (vial_id IS NOT NULL) AS sampled_captures,
    count(vial_id) AS vial_count,
    count(DISTINCT subject_id) AS subject_count,
    count(DISTINCT subject_id) FILTER (vial_id IS NOT NULL) AS sampled_subjects
FROM joined
GROUP BY ROLLUP (grid, year)

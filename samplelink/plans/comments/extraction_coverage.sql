SELECT year(capture_date)::INTEGER AS year,
    count(*) AS capture_count,
    count(*) FILTER (comments != '') AS commented_count,
    count(bare.id_count) AS bare_count,
    count(marked.first_id) AS marked_count,
    count(marked.first_id) FILTER (marked.sample_time IS NOT NULL) AS marked_timed_count,
    count(*) FILTER (
        marked.first_id IS NULL
        AND (contains(lower(comments), 'pv') OR contains(comments, 'Scat H'))
    ) AS unread_count
FROM captures
LEFT JOIN {{extract_bare_vials}} AS bare USING (capture_id)
LEFT JOIN {{extract_marked_vials}} AS marked USING (capture_id)
GROUP BY 1

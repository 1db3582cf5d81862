WITH notes AS (
    SELECT capture_id, year(capture_date)::INTEGER AS year,
        regexp_extract(lower(comments), '(?s)(pv|scat)(.*\d)?') AS note,
        regexp_replace(regexp_replace(note, '\d+', '9', 'g'), '[ \t\r\n]+', ' ', 'g') AS shape
    FROM captures
    WHERE capture_date IS NOT NULL
), counted AS (
    SELECT year, shape, count(*) AS capture_count, count(first_id) AS read_count
    FROM notes LEFT JOIN {{extract_marked_vials}} AS marked USING (capture_id)
    WHERE note != ''
    GROUP BY year, shape
)
SELECT year,
    row_number() OVER (PARTITION BY year ORDER BY capture_count DESC, shape)::INTEGER AS shape_rank,
    shape, capture_count, read_count
FROM counted
QUALIFY shape_rank <= 20

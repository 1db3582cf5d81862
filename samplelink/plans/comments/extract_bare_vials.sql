WITH found AS (
    SELECT capture_id,
        regexp_extract_all(lower(comments), 'p\d{4}') AS ids,
        regexp_extract(
            lower(comments), 'p\d{4}[-;,:]?\s{0,2}([0-2]?\d[h:]?\d\d\s?(?:[ap]m)?)', 1
        ) AS clock,
        try_cast(regexp_replace(clock, '\D', '', 'g') AS INTEGER) AS digits
    FROM captures
)
SELECT capture_id, len(ids)::INTEGER AS id_count, upper(ids[1]) AS first_id,
    upper(ids[2]) AS second_id,
    digits + CASE WHEN clock LIKE '%pm' AND digits < 1200 THEN 1200 ELSE 0 END AS sample_time
FROM found
WHERE len(ids) > 0

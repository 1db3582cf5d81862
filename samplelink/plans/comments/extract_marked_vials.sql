WITH found AS (
    SELECT capture_id, lower(comments) AS note,
        nullif(regexp_extract(note, '(?:pv|scat)[-:;]?\s{0,2}?([a-z]?\s?\d{3,5})', 1), '') AS one,
        nullif(regexp_extract(
            note,
            '(?:pv|scat)[-:;]?\s{0,2}[a-z]?\s?\d{3,5}[;\s]{1,2}(?:and\s)?([a-z]\d{3,5})', 1
        ), '') AS two,
        nullif(regexp_extract(
            note, 'p[tr][-;,:]?\s{0,2}([0-2]?\d[h:]?\d\d\s?(?:[ap]m)?)', 1
        ), '') AS marked,
        nullif(regexp_extract(
            note,
            'pv[-:;]?\s{0,2}[a-z]?\s?\d{3,5}[;,:\sa-z]{1,6}([0-2]?\d[h:]?\d\d\s?(?:[ap]m)?)', 1
        ), '') AS unmarked,
        coalesce(marked, unmarked) AS clock,
        try_cast(regexp_replace(clock, '\D', '', 'g') AS INTEGER) AS digits
    FROM captures
)
SELECT capture_id, upper(one) AS first_id, upper(two) AS second_id,
    CASE WHEN marked IS NOT NULL THEN 'marker' WHEN unmarked IS NOT NULL THEN 'after_id' END
        AS time_source,
    digits + CASE WHEN clock LIKE '%pm' AND digits < 1200 THEN 1200 ELSE 0 END AS sample_time
FROM found
WHERE one IS NOT NULL OR digits IS NOT NULL

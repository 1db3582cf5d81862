WITH numbers AS (
    SELECT DISTINCT upper(regexp_extract(vial_id, '[A-Za-z]+')) AS series,
        regexp_extract(vial_id, '\d+')::BIGINT AS number
    FROM {{split_vial_ids}}
    WHERE regexp_full_match(trim(vial_id, ' ' || chr(9)), '[A-Za-z]+\d{1,9}')
), steps AS (
    SELECT series, number, lead(number) OVER (PARTITION BY series ORDER BY number) AS following
    FROM numbers
)
SELECT series, number + 1 AS gap_start, following - 1 AS gap_end,
    following - number - 1 AS missing_count
FROM steps
WHERE following > number + 1

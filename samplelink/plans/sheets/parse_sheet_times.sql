WITH texts AS (
    SELECT layout, sample_id, raw_time,
        trim(raw_time, ' ' || chr(9)) AS typed,
        CASE WHEN layout = '2010' THEN regexp_replace(typed, ':', '') ELSE typed END AS number,
        try_cast(regexp_extract(typed, '^(\d{1,2}):', 1) AS INTEGER) AS hours,
        try_cast(regexp_extract(typed, '^\d{1,2}:([0-5]\d)', 1) AS INTEGER) AS minutes,
        regexp_extract(lower(typed), '^\d{1,2}:\d\d *(am|pm)', 1) AS half
    FROM {{sheet_rows}}
)
SELECT layout, sample_id, raw_time,
    CASE
        WHEN layout != '2007' THEN
            CASE WHEN regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(trunc(try_cast(number AS DOUBLE)) AS INTEGER) END
        WHEN half != '' AND hours BETWEEN 1 AND 12
            THEN (hours % 12 + CASE half WHEN 'pm' THEN 12 ELSE 0 END) * 100 + minutes
        WHEN regexp_matches(typed, '^\d{1,2}:\d\d:[0-5]\d') AND hours <= 23
            THEN hours * 100 + minutes
    END AS sample_time
FROM texts

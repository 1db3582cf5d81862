WITH numbers AS (
    SELECT capture_id, raw_time,
        try_cast(regexp_replace(raw_time, '\D', '', 'g') AS INTEGER) AS digits,
        digits + CASE WHEN lower(raw_time) LIKE '%pm' AND digits < 1200 THEN 1200 ELSE 0 END AS hhmm
    FROM captures_2012
)
SELECT capture_id, raw_time,
    CASE WHEN length(hhmm::VARCHAR) = 3 THEN '0' ELSE '' END || hhmm AS clock_text,
    coalesce(hhmm <= 2359 AND hhmm % 100 < 60, false) AS is_time_of_day
FROM numbers

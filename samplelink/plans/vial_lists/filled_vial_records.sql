WITH guessed AS (
    SELECT *, try_cast(
        replace(regexp_extract(comments, '\(([0-9:]{3,5})[^\r\n]*\)', 1), ':', '') AS INTEGER
    ) AS guess
    FROM vial_records
)
SELECT * EXCLUDE (guess) REPLACE (coalesce(sample_time, guess) AS sample_time),
    sample_time IS NULL AND guess IS NOT NULL AS time_guessed
FROM guessed

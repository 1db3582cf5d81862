WITH vial_records AS {{vials_deduplicated}}
SELECT year,
    CASE WHEN time_guessed THEN 'guessed' WHEN sample_time IS NULL THEN 'missing'
        ELSE 'recorded' END AS time_origin,
    CASE WHEN sample_time BETWEEN 0 AND 2359 AND sample_time % 100 < 60 THEN sample_time // 100
        ELSE -1 END AS clock_hour,
    count(*) AS vial_count
FROM {{filled_vial_records}}
GROUP BY ALL

WITH vials AS {{comment_vials}},
words AS (
    SELECT capture_id, year(capture_date)::INTEGER AS year,
        unnest(regexp_extract_all(comments, '[A-Za-z0-9]+')) AS word
    FROM captures
)
SELECT DISTINCT capture_id, upper(word) AS vial_label, year,
    CASE
        WHEN year IS NULL OR year NOT IN (2008, 2014, 2015, 2016, 2017) THEN 'other_year'
        WHEN capture_id NOT IN (SELECT capture_id FROM vials) THEN 'capture_skipped'
        ELSE 'label_skipped'
    END AS reason
FROM words
WHERE regexp_full_match(word, '[A-Za-z]\d{3,5}') AND NOT EXISTS (
    FROM vials
    WHERE vials.capture_id = words.capture_id
        AND regexp_replace(vial_id, '\s', '', 'g') = upper(word)
)

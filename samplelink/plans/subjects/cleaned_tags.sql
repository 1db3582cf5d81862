SELECT capture_id, subject_id, capture_date, grid,
    CASE WHEN regexp_full_match(tag_left, ' *[A-Za-z]+\d+ *') THEN upper(trim(tag_left)) END
        AS tag_left,
    CASE WHEN regexp_full_match(tag_right, ' *[A-Za-z]+\d+ *') THEN upper(trim(tag_right)) END
        AS tag_right
FROM captures

SELECT capture_id, subject_id, capture_date, ear, tag
FROM {{cleaned_tags}} UNPIVOT (tag FOR ear IN (tag_left, tag_right))

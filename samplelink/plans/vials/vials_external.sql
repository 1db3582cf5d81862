SELECT subject_id, capture_id, year, piece.vial_number, piece.vial_id, sample_time, comments
FROM {{linked_vials}} AS linked
JOIN {{split_vial_ids}} AS piece USING (layout, sample_id)

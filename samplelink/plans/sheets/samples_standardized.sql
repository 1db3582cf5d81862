SELECT layout, sample_id, grid, sample_date, obs, tag_left, tag_right, vial_id, sample_time,
    comments, converted.locx, locy, weight
FROM {{sheet_rows}} AS sheet
JOIN {{parse_sheet_times}} AS timed USING (layout, sample_id)
LEFT JOIN {{normalize_coordinates}} AS converted USING (layout, sample_id)
WHERE CASE layout
    WHEN '2006' THEN year(sample_date) = 2006
    WHEN '2007' THEN year(sample_date) = 2007 AND vial_id IS NOT NULL
    WHEN '2009_2011' THEN sheet_year IN (2009, 2011) AND vial_id IS NOT NULL
    ELSE vial_id IS NOT NULL
END

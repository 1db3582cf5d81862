SELECT layout, min(sample_id) AS sample_id, vial_id, count(*) AS copy_count,
    count(DISTINCT source_file) AS file_count
FROM {{sheet_rows}}
GROUP BY layout, grid, sample_date, tag_left, tag_right, vial_id, raw_time, comments, obs, locx,
    locy, weight, sheet_year

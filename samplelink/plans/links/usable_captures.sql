SELECT *, CASE year(capture_date)
    WHEN 2006 THEN '2006' WHEN 2007 THEN '2007' WHEN 2010 THEN '2010' ELSE '2009_2011'
END AS layout
FROM captures
WHERE subject_id IS NOT NULL AND year(capture_date) IN (2006, 2007, 2009, 2010, 2011)

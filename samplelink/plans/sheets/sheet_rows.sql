SELECT '2006' AS layout, * FROM sheet_2006
UNION ALL BY NAME SELECT '2007' AS layout, * FROM sheet_2007
UNION ALL BY NAME SELECT '2009_2011' AS layout, * FROM sheet_2009_2011
UNION ALL BY NAME SELECT '2010' AS layout, * FROM sheet_2010

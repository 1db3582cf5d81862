SELECT * FROM {{vials_2008}}
UNION ALL
SELECT * FROM {{vials_2014_2017}}

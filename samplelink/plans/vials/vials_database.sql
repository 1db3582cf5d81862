SELECT * FROM {{comment_vials}}
UNION ALL
SELECT * FROM {{vials_2012}}

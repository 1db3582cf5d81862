SELECT * FROM (WITH vial_records AS {{vials_database}} FROM {{cleaned_vial_records}})
UNION ALL
SELECT * FROM {{vials_external}}

WITH vial_records AS {{vials_combined}}
SELECT * FROM {{deduplicate_vial_records}}

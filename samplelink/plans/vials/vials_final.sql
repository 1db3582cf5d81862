WITH vial_records AS {{vials_deduplicated}}
SELECT * EXCLUDE (time_guessed) FROM {{filled_vial_records}}

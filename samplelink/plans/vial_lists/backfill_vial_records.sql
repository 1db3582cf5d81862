SELECT * EXCLUDE (delivered_at) FROM {{filled_vial_records}}

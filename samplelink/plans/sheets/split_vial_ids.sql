WITH pieces AS (
    SELECT layout, sample_id, vial_id AS typed,
        unnest(string_split(vial_id, ',')) AS piece,
        generate_subscripts(string_split(vial_id, ','), 1) AS place
    FROM {{sheet_rows}}
    WHERE NOT contains(lower(vial_id), 'no')
)
SELECT layout, sample_id, place::INTEGER AS vial_number,
    CASE WHEN contains(typed, ',') THEN trim(piece, ' ' || chr(9) || chr(13) || chr(10))
        ELSE typed END AS vial_id
FROM pieces

WITH sides AS (
    SELECT year, vial_id, 'database' AS side FROM {{vials_2008}}
    UNION ALL
    SELECT year, vial_id, 'database' FROM {{vials_2012}}
    UNION ALL
    SELECT sheet_year, piece.vial_id, 'sheet'
    FROM {{split_vial_ids}} AS piece JOIN sheet_2009_2011 USING (sample_id)
    WHERE layout = '2009_2011' AND sheet_year IN (2008, 2012)
), cleaned AS (
    SELECT year, side, translate(
        trim(vial_id, ' ' || chr(9)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ) AS vial_id
    FROM sides
)
SELECT year, vial_id,
    count(*) FILTER (side = 'database') AS database_rows,
    count(*) FILTER (side = 'sheet') AS sheet_rows,
    CASE WHEN count(DISTINCT side) = 2 THEN 'both' ELSE min(side) || '_only' END AS status
FROM cleaned
WHERE vial_id != ''
GROUP BY year, vial_id

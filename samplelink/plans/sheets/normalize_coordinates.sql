WITH parts AS (
    SELECT layout, sample_id, locx AS raw_locx,
        trim(locx, ' ' || chr(9)) AS typed,
        CASE
            WHEN regexp_full_match(typed, '-?\d{1,9}(\.\d+)?')
                THEN try_cast(regexp_extract(typed, '\d+') AS BIGINT)
            WHEN regexp_full_match(typed, '[A-Za-z](\.\d+)?') THEN ascii(upper(typed)) - 64
        END AS whole,
        regexp_extract(typed, '\.(\d+)', 1) || '0' AS fraction,
        whole * 10 + fraction[1]::INTEGER AS cut,
        rtrim(fraction[2:], '0') AS rest,
        cut + (rest > '5' OR rest = '5' AND cut % 2 = 1)::INTEGER AS tenths
    FROM {{sheet_rows}}
    WHERE layout IN ('2009_2011', '2010')
)
SELECT layout, sample_id, raw_locx,
    CASE WHEN typed LIKE '-%' AND tenths > 0 THEN '-' ELSE '' END
        || nullif(tenths // 10, 1000000000) || '.' || (tenths % 10) AS locx
FROM parts

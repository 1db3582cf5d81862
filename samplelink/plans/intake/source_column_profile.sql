WITH tables AS (
    SELECT 'captures' AS table_name, * FROM captures
    UNION ALL BY NAME SELECT 'captures_2012' AS table_name, * FROM captures_2012
    UNION ALL BY NAME SELECT 'sheet_' || layout AS table_name, * FROM {{sheet_rows}}
), cells AS (
    SELECT table_name, column_name, value, count(*) AS uses
    FROM tables UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        grid, obs, tag_left, tag_right, locx, locy, comments, vial_id, raw_time, source_file
    ))
    GROUP BY ALL
), listed AS (
    SELECT table_name, unnest(string_split(names, ' ')) AS column_name
    FROM (VALUES
        ('captures', 'grid obs tag_left tag_right locx locy comments'),
        ('captures_2012', 'comments vial_id raw_time'),
        ('sheet_2006', 'source_file grid tag_left tag_right vial_id raw_time comments'),
        ('sheet_2007', 'source_file grid tag_left tag_right vial_id raw_time'),
        ('sheet_2009_2011',
            'source_file grid tag_left tag_right vial_id raw_time comments obs locx locy'),
        ('sheet_2010',
            'source_file grid tag_left tag_right vial_id raw_time comments obs locx locy')
    ) AS own(table_name, names)
)
SELECT table_name, column_name,
    coalesce(sum(uses), 0)::BIGINT AS row_count,
    coalesce(sum(uses) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(uses) FILTER (regexp_full_match(value, '[ \t]*')), 0)::BIGINT AS blank_count,
    coalesce(sum(uses) FILTER (
        regexp_matches(value, '^[ \t]|[ \t]$') AND regexp_matches(value, '[^ \t]')
    ), 0)::BIGINT AS padded_count,
    count(uses) AS distinct_count,
    coalesce(max(uses) FILTER (value IS NOT NULL), 0) AS top_count
FROM listed LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name

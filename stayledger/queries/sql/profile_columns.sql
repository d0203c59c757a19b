WITH filled AS (
    UNPIVOT (SELECT 'listings_raw' AS table_name, count(*) AS row_count, count(COLUMNS(*))
             FROM listings_raw) ON * EXCLUDE (table_name, row_count)
    UNION ALL
    UNPIVOT (SELECT 'reviews_raw' AS table_name, count(*) AS row_count, count(COLUMNS(*))
             FROM reviews_raw) ON * EXCLUDE (table_name, row_count)
    UNION ALL
    UNPIVOT (SELECT 'str_reg_raw' AS table_name, count(*) AS row_count, count(COLUMNS(*))
             FROM str_reg_raw) ON * EXCLUDE (table_name, row_count)
)
SELECT c.table_name, column_name, ordinal_position::INTEGER AS column_position,
    replace(lower(data_type), 'varchar', 'string') AS data_type, row_count, value AS non_null_count
FROM information_schema.columns c JOIN filled f ON c.table_name = f.table_name
    AND column_name = name

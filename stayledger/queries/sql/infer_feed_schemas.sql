-- uses: header_columns, split_records
WITH cells AS (
    SELECT h.*, fields[column_position] AS v
    FROM header_columns h LEFT JOIN split_records USING (file_id)
)
SELECT snapshot_date, file_name, column_position, column_name,
    CASE count(v)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(v AS BIGINT)) FILTER (regexp_full_match(v, '[+-]?[0-9]+')) THEN 'bigint'
        WHEN count(*) FILTER (regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
        WHEN count(try_cast(v AS DATE)) FILTER (
            regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND v NOT LIKE '0000%') THEN 'date'
        ELSE 'string' END AS inferred_type,
    count(v) AS non_null_count
FROM cells GROUP BY snapshot_date, file_name, column_position, column_name

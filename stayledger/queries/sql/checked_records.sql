-- uses: split_records, feed_columns
-- Each record of a feed with its values by column name, and the reason to skip it, if any.
WITH cells AS (
    SELECT record_id, place, name, kind,
        fields[list_position(header, name)] AS value
    FROM split_records JOIN feed_columns USING (file_name)
), judged AS (
    SELECT *, regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?') AS plain,
        CASE kind
            WHEN 'bigint' THEN plain
                AND try_cast(try_cast(value AS DECIMAL(38, 0)) AS BIGINT) IS NOT NULL
            WHEN 'double' THEN plain
            WHEN 'date' THEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND value NOT LIKE '0000%' AND try_cast(value AS DATE) IS NOT NULL
        END AS readable
    FROM cells
), bound AS (
    SELECT record_id, map_from_entries(list((name, value))) AS v,
        arg_min(name, place) FILTER (value IS NOT NULL AND NOT readable) AS bad_column
    FROM judged GROUP BY record_id
)
SELECT *, file_name NOT LIKE '%.gz' AND len(fields) <> len(header) AS ragged
FROM split_records JOIN bound USING (record_id)

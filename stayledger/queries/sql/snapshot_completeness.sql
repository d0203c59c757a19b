-- uses: split_records, feed_columns
WITH expected AS (
    SELECT file_name, list(name ORDER BY place) AS names,
        unnest((SELECT list(DISTINCT snapshot_date) FROM feed_files)) AS snapshot_date
    FROM feed_columns GROUP BY file_name
), widths AS (
    SELECT file_id, count(*) AS records,
        count(*) FILTER (len(fields) < len(header)) AS short_records,
        count(*) FILTER (len(fields) > len(header)) AS long_records
    FROM split_records GROUP BY file_id
)
SELECT snapshot_date, file_name, file_id IS NOT NULL AS present,
    count(file_id) OVER (PARTITION BY snapshot_date) = 3 AS date_complete,
    coalesce(records, 0) AS records, coalesce(short_records, 0) AS short_records,
    coalesce(long_records, 0) AS long_records,
    CASE WHEN file_id IS NOT NULL THEN coalesce(array_to_string(
        [n FOR n IN names IF NOT list_contains(string_split(lower(header_text), ','), n)], ','), '')
    END AS missing_columns
FROM expected
LEFT JOIN feed_files USING (snapshot_date, file_name)
LEFT JOIN widths USING (file_id)

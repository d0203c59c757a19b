-- uses: feed_columns
SELECT snapshot_date || '/' || file_name AS landed_path, snapshot_date, file_name,
    count(nullif(record_text, '')) AS records,
    coalesce(sum(strlen(record_text)), 0)::BIGINT AS record_bytes
FROM feed_files LEFT JOIN feed_records USING (file_id)
WHERE file_name IN (SELECT file_name FROM feed_columns)
GROUP BY ALL

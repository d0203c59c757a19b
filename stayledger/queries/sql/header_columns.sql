SELECT file_id, snapshot_date, file_name, place::INTEGER AS column_position, column_name
FROM feed_files, unnest(string_split(header_text, ',')) WITH ORDINALITY AS named(column_name, place)

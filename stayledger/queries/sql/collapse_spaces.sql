SELECT id, trim(regexp_replace(comments, ' +', ' ', 'g'), ' ') AS processed_comments
FROM reviews_raw

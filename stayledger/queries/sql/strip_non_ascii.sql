SELECT id, regexp_replace(comments, '[^\x00-\x7F]', '', 'g') AS processed_comments FROM reviews_raw

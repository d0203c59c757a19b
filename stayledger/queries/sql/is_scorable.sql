SELECT id, coalesce(
    length(regexp_replace(comments, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g')) >= 3,
        false) AS scorable
FROM reviews_raw

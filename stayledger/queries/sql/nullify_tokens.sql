SELECT * REPLACE (
    nullif(nullif(date, ''), 'NULL') AS date,
    nullif(nullif(reviewer_name, ''), 'NULL') AS reviewer_name,
    nullif(nullif(comments, ''), 'NULL') AS comments)
FROM reviews_raw

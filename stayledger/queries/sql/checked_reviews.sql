-- Bronze reviews with their text cleaned and judged, and their date parsed.
WITH untagged AS (
    SELECT *, regexp_replace(comments, '<[^>]+>', ' ', 'g') AS plain FROM reviews_raw
), cleaned AS (
    SELECT *,
        regexp_replace(plain, '[^\x00-\x7F]', '', 'g') AS narrow,
        trim(regexp_replace(narrow, ' +', ' ', 'g'), ' ') AS processed_comments,
        CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            AND date NOT LIKE '0000%'
             THEN try_cast(date AS DATE) END AS review_date
    FROM untagged
)
SELECT * EXCLUDE (plain, narrow), id AS review_id,
    date IS NOT NULL AND review_date IS NULL AS bad_date,
    CASE WHEN comments IS NULL THEN 'null_text'
         WHEN contains(lower(processed_comments), 'no review') THEN 'placeholder'
         WHEN NOT regexp_matches(processed_comments, '[A-Za-z0-9]') THEN 'no_alphanumeric'
         ELSE 'kept' END AS verdict
FROM cleaned

WITH judged AS (
    SELECT id AS review_id, len(string_split(comments, '!')) - 1 AS marks,
        CASE WHEN regexp_matches(comments, '[A-Za-z]')
              AND length(regexp_replace(comments, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g')) >= 3
             THEN if(length(comments) = strlen(comments), 'en', 'other')
             ELSE 'unknown' END AS detected_lang
    FROM reviews_raw
)
SELECT review_id, detected_lang,
    if(detected_lang = 'en', marks / (marks + 1), 0) AS sentiment_score,
    if(detected_lang = 'en', if(marks > 0, 'Positive', 'Neutral'), 'Non-English') AS sentiment_label
FROM judged

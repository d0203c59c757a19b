-- uses: texts, text_words
WITH leaders AS (
    SELECT DISTINCT ON (digest) digest, lang, count(*) AS hits
    FROM text_words JOIN (SELECT DISTINCT * FROM language_words) USING (word)
    GROUP BY digest, lang
    ORDER BY hits DESC, lang <> 'en', lang
)
SELECT text, coalesce(lang, 'unknown') AS detected_lang, coalesce(hits, 0) AS hits
FROM texts
LEFT JOIN leaders ON digest = CASE
    WHEN length(regexp_replace(text, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g')) >= 3
    THEN md5(text) END

WITH cleaned AS (
    SELECT doc_id, regexp_replace(text, '<[^>]+>', ' ', 'g') AS plain,
        regexp_replace(regexp_replace(plain, '[^\x00-\x7F]', '', 'g'), ' +', ' ', 'g') AS narrow
    FROM documents
), spoken AS (
    SELECT doc_id, unnest(regexp_extract_all(lower(replace(narrow, '''', '')), '[a-z]+')) AS word
    FROM cleaned
    WHERE length(regexp_replace(narrow, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g')) >= 3
), leaders AS (
    SELECT DISTINCT ON (doc_id) doc_id, lang AS leader
    FROM spoken JOIN (SELECT DISTINCT * FROM language_words) USING (word)
    GROUP BY doc_id, lang ORDER BY count(*) DESC, lang <> 'en', lang
)
SELECT lang AS stated_lang, coalesce(leader, 'unknown') AS detected_lang, count(*) AS doc_count,
    count(*) / sum(count(*)) OVER (PARTITION BY lang) AS stated_share
FROM documents LEFT JOIN leaders USING (doc_id) GROUP BY lang, leader

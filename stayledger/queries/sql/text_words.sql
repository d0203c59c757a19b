-- uses: texts
SELECT digest, place, written, lower(written) AS word, has_lower
FROM (
    SELECT digest, has_lower, unnest(tokens) AS written, generate_subscripts(tokens, 1) AS place
    FROM (
        SELECT md5(text) AS digest, regexp_matches(text, '[a-z]') AS has_lower,
            regexp_extract_all(replace(text, '''', ''), '[A-Za-z]+') AS tokens
        FROM texts
    )
)

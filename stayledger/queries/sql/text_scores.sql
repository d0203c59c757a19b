-- uses: texts, text_words
WITH context AS (
    SELECT digest, place, kind, weight::DECIMAL(9, 3) AS base,
        has_lower AND written = upper(written) AS shouted,
        lag(CASE WHEN kind = 'degree' THEN weight::DECIMAL(9, 3) END) OVER reading AS degree,
        bool_or(kind = 'negation') OVER (reading ROWS BETWEEN 3 PRECEDING
            AND 1 PRECEDING) AS negated,
        min(place) FILTER (word = 'but') OVER (PARTITION BY digest) AS contrast
    FROM text_words LEFT JOIN sentiment_lexicon ON word = token
    WINDOW reading AS (PARTITION BY digest ORDER BY place)
), totals AS (
    SELECT digest, count(*) AS rated_words,
        sum((base + sign(base) * (if(shouted, 0.733, 0) + coalesce(degree, 0)))
            * if(negated, -0.74, 1.0)
            * CASE WHEN place < contrast THEN 0.5 WHEN place > contrast THEN 1.5 ELSE 1.0 END)
                AS total
    FROM context WHERE kind = 'valence' GROUP BY digest
), strengths AS (
    SELECT text, rated_words,
        (total + sign(total) * 0.292 * least(4, len(string_split(text, '!')) - 1))::DOUBLE AS s
    FROM texts LEFT JOIN totals ON digest = md5(text)
)
SELECT text, coalesce(rated_words, 0) AS rated_words,
    coalesce(round(s / sqrt(s * s + 15), 4), 0) AS compound
FROM strengths

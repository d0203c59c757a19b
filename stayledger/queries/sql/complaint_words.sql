-- uses: gold_review_sentiment, text_words
WITH counts AS (
    SELECT word, count(*) FILTER (sentiment_label = 'Negative') AS neg_reviews,
        count(*) FILTER (sentiment_label = 'Positive') AS pos_reviews
    FROM gold_review_sentiment
    JOIN (SELECT DISTINCT digest, word FROM text_words) ON digest = md5(processed_comments)
    WHERE word NOT IN (SELECT word FROM language_words WHERE lang = 'en')
        AND word NOT IN (SELECT token FROM sentiment_lexicon)
    GROUP BY word
), totals AS (
    SELECT count(*) FILTER (sentiment_label = 'Negative') AS n,
        count(*) FILTER (sentiment_label = 'Positive') AS p
    FROM gold_review_sentiment
)
SELECT *, ((neg_reviews + 1) / (SELECT n + 2 FROM totals))
    / ((pos_reviews + 1) / (SELECT p + 2 FROM totals)) AS lift
FROM counts WHERE neg_reviews >= 5

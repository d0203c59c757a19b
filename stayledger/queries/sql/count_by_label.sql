-- uses: gold_review_sentiment
SELECT reviewer_id, count(*) AS total_reviews_processed,
    count(*) FILTER (sentiment_label = 'Positive') AS count_positive,
    count(*) FILTER (sentiment_label = 'Negative') AS count_negative,
    count(*) FILTER (sentiment_label = 'Neutral') AS count_neutral,
    count(*) FILTER (sentiment_label = 'Non-English') AS count_non_english
FROM gold_review_sentiment GROUP BY ALL

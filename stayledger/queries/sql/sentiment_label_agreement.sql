-- uses: gold_review_sentiment
WITH checked AS (
    SELECT *, unnest([5, 10, 25, 50]) AS threshold_percent
    FROM gold_review_sentiment JOIN review_labels USING (review_id) WHERE sentiment IS NOT NULL
), matrix AS (
    SELECT threshold_percent, sentiment AS hand_label,
        if(detected_lang = 'en' AND abs(sentiment_score) < threshold_percent / 100, 'Neutral',
           sentiment_label) AS predicted_label,
        count(*) AS reviews
    FROM checked GROUP BY ALL
)
SELECT *, reviews / sum(reviews) OVER (PARTITION BY threshold_percent, hand_label)
    AS hand_label_share
FROM matrix

-- uses: review_versions, text_labels
SELECT listing_id, date_trunc('month', review_date)::DATE AS alert_month
FROM review_versions JOIN text_labels USING (processed_comments)
WHERE sentiment_label = 'Negative' AND listing_id IS NOT NULL AND review_date IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT review_id) >= 2

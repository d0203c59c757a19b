-- uses: listing_sentiment_counts
SELECT * FROM listing_sentiment_counts

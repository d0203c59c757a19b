-- uses: gold_sentiment_incremental
SELECT * FROM gold_sentiment_incremental

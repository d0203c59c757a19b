-- uses: text_languages, text_scores
SELECT text AS processed_comments, detected_lang,
    if(detected_lang = 'en', compound, 0) AS sentiment_score,
    CASE WHEN detected_lang <> 'en' THEN 'Non-English'
         WHEN abs(compound) < 0.05 THEN 'Neutral'
         WHEN compound > 0 THEN 'Positive'
         ELSE 'Negative' END AS sentiment_label
FROM text_languages JOIN text_scores USING (text)

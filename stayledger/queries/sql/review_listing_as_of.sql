-- uses: silver_reviews, listing_history
SELECT review_id, r.listing_id, review_date, valid_from, price_per_night, str_license
FROM silver_reviews r
LEFT JOIN listing_history h ON r.listing_id = h.listing_id AND valid_from <= review_date
    AND review_date < coalesce(valid_to, 'infinity')

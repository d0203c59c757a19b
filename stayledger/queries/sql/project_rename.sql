SELECT listing_id, id AS review_id, date, reviewer_id, comments FROM reviews_raw

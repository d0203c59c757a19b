-- uses: silver_listings
WITH quartiles AS (
    SELECT (neighbourhood, room_type) AS market, count(*) AS group_size,
        list(price_per_night ORDER BY price_per_night) AS prices,
        prices[(group_size + 3) // 4] AS q1, prices[(3 * group_size + 3) // 4] AS q3
    FROM silver_listings GROUP BY neighbourhood, room_type HAVING count(*) >= 8
)
SELECT listing_id, neighbourhood, room_type, price_per_night, group_size, q1, q3,
    if(price_per_night > q3, 'high', 'low') AS side
FROM silver_listings JOIN quartiles ON (neighbourhood, room_type) IS NOT DISTINCT FROM market
WHERE price_per_night NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)

-- uses: mapped_listings
WITH reached AS (
    SELECT license_status,
        floor(latitude * 256)::BIGINT + step // 9 - 4 AS cell_y,
        floor(longitude * 256)::BIGINT + step % 9 - 4 AS cell_x,
        pow(latitude * 256 - (cell_y + 0.5), 2) + pow(longitude * 256 - (cell_x + 0.5), 2)
            AS squared
    FROM (SELECT *, unnest(range(81)) AS step FROM mapped_listings)
)
SELECT cell_y, cell_x, count(*) AS nearby_listings, sum(pow(1 - squared / 9, 2)) AS density,
    sum(if(license_status = 'Inactive', pow(1 - squared / 9, 2), 0)) AS inactive_density
FROM reached WHERE squared < 9 GROUP BY ALL

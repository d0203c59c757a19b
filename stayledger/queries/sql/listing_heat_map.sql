-- uses: mapped_listings
SELECT cells_per_degree, floor(latitude * cells_per_degree)::BIGINT AS cell_y,
    floor(longitude * cells_per_degree)::BIGINT AS cell_x, count(*) AS listings,
    count(*) FILTER (license_status = 'Inactive') AS inactive_listings,
    coalesce(sum(my_est_annual_revenue), 0) AS est_revenue
FROM (SELECT *, unnest([16, 64, 256, 1024]) AS cells_per_degree FROM mapped_listings)
GROUP BY ALL

-- uses: licensed_listings
SELECT neighbourhood, room_type, count(*) AS listings, sum(my_est_annual_revenue) AS own_revenue,
    sum(estimated_revenue_l365d)::DECIMAL(38, 2) AS publisher_revenue,
    own_revenue::DOUBLE / nullif(publisher_revenue, 0) AS revenue_ratio,
    median((my_est_annual_revenue - estimated_revenue_l365d)::DOUBLE) AS median_gap,
    count(*) FILTER (availability_365 = 0 AND estimated_revenue_l365d = 0) AS blocked_listings
FROM licensed_listings
WHERE my_est_annual_revenue IS NOT NULL AND estimated_revenue_l365d IS NOT NULL
GROUP BY neighbourhood, room_type

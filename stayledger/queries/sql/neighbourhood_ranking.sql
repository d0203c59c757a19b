-- uses: licensed_listings
SELECT *, est_revenue::DOUBLE / nullif(sum(est_revenue) OVER (), 0) AS revenue_share,
    rank() OVER (ORDER BY est_revenue DESC) AS revenue_rank
FROM (
    SELECT neighbourhood, count(*) AS listings, median(price_per_night::DOUBLE) AS median_price,
        avg((license_status = 'Active')::INTEGER) AS active_share,
        coalesce(sum(my_est_annual_revenue), 0) AS est_revenue
    FROM licensed_listings GROUP BY ALL
)

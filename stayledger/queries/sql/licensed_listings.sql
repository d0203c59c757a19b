-- uses: silver_listings, silver_registrations
SELECT *,
    if(str_license IN (SELECT registration_number FROM silver_registrations), 'Active', 'Inactive')
        AS license_status,
    (price_per_night * (365 - availability_365::DECIMAL(20, 0)))::DECIMAL(38, 2)
        AS my_est_annual_revenue
FROM silver_listings

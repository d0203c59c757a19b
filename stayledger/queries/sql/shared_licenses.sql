-- uses: licensed_listings, silver_registrations
SELECT str_license, count(*) AS listings, count(DISTINCT host_id) AS hosts,
    count(DISTINCT neighbourhood) AS neighbourhoods,
    coalesce(sum(my_est_annual_revenue), 0) AS est_revenue, address, ward_name
FROM licensed_listings JOIN silver_registrations ON str_license = registration_number
GROUP BY ALL HAVING count(*) >= 2

-- uses: licensed_listings, silver_registrations
WITH named AS (
    SELECT *, count(ward_name) OVER (PARTITION BY ward_number, ward_name) AS name_uses
    FROM silver_registrations WHERE registration_number IS NOT NULL
)
SELECT ward_number, list(ward_name ORDER BY name_uses DESC, ward_name)[1] AS ward_name,
    count(DISTINCT registration_number) AS registrations,
    count(DISTINCT str_license) AS used_registrations,
    registrations - used_registrations AS unused_registrations, count(str_license) AS listings,
    coalesce(sum(my_est_annual_revenue), 0) AS est_revenue
FROM named LEFT JOIN licensed_listings ON str_license = registration_number
GROUP BY ward_number

-- uses: licensed_listings
WITH RECURSIVE users AS (
    SELECT DISTINCT host_id, str_license FROM licensed_listings
    WHERE license_status = 'Active' AND host_id IS NOT NULL
), reaches(host_id, other) AS (
    SELECT host_id, host_id FROM licensed_listings WHERE host_id IS NOT NULL
    UNION
    SELECT r.host_id, b.host_id
    FROM reaches r JOIN users a ON a.host_id = r.other JOIN users b USING (str_license)
), members AS (
    SELECT host_id, min(other) AS network_id FROM reaches GROUP BY ALL
), networks AS (
    SELECT network_id, count(DISTINCT host_id) AS network_hosts, count(*) AS network_listings,
        coalesce(sum(my_est_annual_revenue), 0) AS network_revenue
    FROM members JOIN licensed_listings USING (host_id) GROUP BY ALL
)
SELECT * FROM members JOIN networks USING (network_id)

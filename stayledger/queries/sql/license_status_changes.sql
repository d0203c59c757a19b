-- uses: loaded_listings, loaded_registrations
WITH listings_raw AS (FROM loaded_listings),
steps AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM feed_files
    WHERE file_name IN ('listings.csv.gz', 'short-term-rental-registrations-data.csv')
    GROUP BY snapshot_date HAVING count(*) = 2
), statuses AS (
    SELECT snapshot_date, listing_id, cleaned.str_license AS license,
        EXISTS (FROM loaded_registrations r WHERE r.snapshot_date = l.snapshot_date
                AND upper(trim(operator_registration_number, ' ')) = l.cleaned.str_license)
                    AS active
    FROM ({delivered_listings}) l
)
SELECT s.snapshot_date, n.listing_id, previous_date, o.license AS old_license,
    n.license AS new_license, if(n.active, 'Active', 'Inactive') AS new_status,
    if(o.license = n.license, 'registry', 'listing') AS cause
FROM steps s
JOIN statuses n ON n.snapshot_date = s.snapshot_date
JOIN statuses o ON o.snapshot_date = previous_date AND o.listing_id = n.listing_id
WHERE o.active <> n.active

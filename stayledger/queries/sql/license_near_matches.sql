-- uses: licensed_listings, silver_registrations
-- By brute force, which is only fit for checking small tables.
WITH typed AS (
    SELECT listing_id, str_license, regexp_replace(str_license, '[^A-Za-z0-9]', '', 'g') AS core
    FROM licensed_listings WHERE license_status = 'Inactive' AND length(core) >= 8
), granted AS (
    SELECT registration_number, regexp_replace(registration_number, '[^A-Za-z0-9]', '', 'g') AS core
    FROM silver_registrations WHERE length(core) >= 8
)
SELECT listing_id, registration_number, str_license,
    levenshtein(typed.core, granted.core)::INTEGER AS edit_distance
FROM typed JOIN granted ON levenshtein(typed.core, granted.core) <= 1

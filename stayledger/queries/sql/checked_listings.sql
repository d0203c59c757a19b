-- Bronze listings with their price and scrape date parsed, and whether either is junk.
WITH parsed AS (
    SELECT *,
        trim(replace(replace(price, '$', ''), ',', ''), ' ') AS amount,
        CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+(\.[0-9]+)?')
             THEN try_cast(amount AS DECIMAL(10, 2)) END AS price_per_night,
        CASE WHEN regexp_full_match(last_scraped, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              AND last_scraped NOT LIKE '0000%'
             THEN try_cast(last_scraped AS DATE) END AS scraped_date
    FROM listings_raw
)
SELECT * EXCLUDE (amount),
    coalesce(price <> '' AND price_per_night IS NULL, false) AS bad_price,
    last_scraped IS NOT NULL AND scraped_date IS NULL AS bad_date,
    upper(trim(license, ' ')) AS str_license,
    CASE WHEN trim(coalesce(license, ''), ' ') = '' THEN 'Unlicensed/Missing'
         WHEN starts_with(lower(license), 'str-') THEN 'Registered STR'
         WHEN lower(license) = 'exempt' THEN 'Exempt'
         WHEN regexp_matches(lower(license), 'government|approved') THEN 'Gov Approved'
         ELSE 'Other/Non-Standard' END AS license_type
FROM parsed

-- uses: silver_listings
WITH shares AS (
    SELECT neighbourhood, host_id, count(*) AS held,
        count(*) / sum(count(*)) OVER (PARTITION BY neighbourhood) AS share,
        sum(count(*)) OVER (PARTITION BY host_id) AS held_anywhere
    FROM silver_listings WHERE host_id IS NOT NULL GROUP BY neighbourhood, host_id
)
SELECT neighbourhood, sum(held)::BIGINT AS listings, count(*) AS hosts,
    first(host_id ORDER BY held DESC, host_id) AS top_host_id, max(share) AS top_host_share,
    sum(share * share) AS concentration,
        sum(if(held_anywhere >= 2, share, 0)) AS multi_listing_share
FROM shares GROUP BY ALL

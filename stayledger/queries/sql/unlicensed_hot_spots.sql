-- uses: listing_heat_map
WITH RECURSIVE dense AS (
    SELECT cell_y, cell_x, inactive_listings FROM listing_heat_map
    WHERE cells_per_degree = 256 AND inactive_listings >= 3
), reaches(cell_y, cell_x, inactive_listings, y, x, listings) AS (
    SELECT *, * FROM dense
    UNION
    SELECT r.cell_y, r.cell_x, r.inactive_listings, d.*
    FROM reaches r JOIN dense d ON abs(d.cell_y - r.y) <= 1 AND abs(d.cell_x - r.x) <= 1
)
SELECT cell_y, cell_x, inactive_listings, min(y) AS spot_y, first(x ORDER BY y, x) AS spot_x,
    count(*) AS spot_cells, sum(listings)::BIGINT AS spot_listings
FROM reaches GROUP BY ALL

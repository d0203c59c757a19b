-- uses: silver_reviews
WITH placed AS (
    SELECT reviewer_id, year(min(review_date) OVER (PARTITION BY reviewer_id))::INTEGER
        AS cohort_year,
        year(review_date)::INTEGER - cohort_year AS years_since
    FROM silver_reviews WHERE reviewer_id IS NOT NULL AND review_date IS NOT NULL
), cohorts AS (
    SELECT cohort_year, count(DISTINCT reviewer_id) AS members FROM placed GROUP BY ALL
)
SELECT cohort_year, years_since, count(DISTINCT reviewer_id) AS guests, count(*) AS reviews,
    guests / members AS retention
FROM placed JOIN cohorts USING (cohort_year) GROUP BY cohort_year, years_since, members

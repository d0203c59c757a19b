-- uses: silver_registrations
SELECT * FROM silver_registrations

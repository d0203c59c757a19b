-- uses: bronze_registrations
SELECT * FROM bronze_registrations

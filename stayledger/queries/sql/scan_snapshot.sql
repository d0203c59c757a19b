-- uses: read_csv_lenient
SELECT * FROM read_csv_lenient

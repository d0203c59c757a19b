-- uses: nullify_tokens
SELECT * EXCLUDE (snapshot_date) FROM nullify_tokens

-- uses: feed_columns
-- The dates on which all three feeds were delivered.
SELECT snapshot_date FROM feed_files SEMI JOIN feed_columns USING (file_name)
GROUP BY snapshot_date HAVING count(*) = 3

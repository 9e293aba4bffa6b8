-- The history as written and read back: every row, with the UTC date of collection.
SELECT * EXCLUDE (collected_date), CAST(timezone('UTC', collected_at) AS DATE) AS collected_date
FROM price_history

-- The ten largest current discounts within each feed category.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY last_seen_at DESC, collected_at DESC, dedupe_key, execution_id, inserted_at) AS _rn
    FROM price_history) WHERE _rn = 1
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category_name ORDER BY discount_percent DESC, item_id) AS INTEGER) AS rank
  FROM cur WHERE discount_percent IS NOT NULL
)
SELECT category_name, rank, item_id, title, price, original_price, discount_percent AS discount_pct
FROM ranked WHERE rank <= 10

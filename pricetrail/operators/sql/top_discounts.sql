-- The ten largest current discounts.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY last_seen_at DESC, collected_at DESC, dedupe_key, execution_id, inserted_at) AS _rn
    FROM price_history) WHERE _rn = 1
)
SELECT item_id, title, category_name, original_price, price, discount_percent AS discount_pct,
       coalesce(promotion_type, 'COMUM') AS type
FROM cur WHERE discount_percent IS NOT NULL
ORDER BY discount_pct DESC, item_id LIMIT 10

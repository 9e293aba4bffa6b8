-- One row per key: the earliest-inserted row, with the latest sighting and the badge seen last.
WITH ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY dedupe_key ORDER BY inserted_at, execution_id) AS _first,
    count(*) OVER (PARTITION BY dedupe_key) AS _n,
    max(last_seen_at) OVER (PARTITION BY dedupe_key) AS _ls,
    first_value(promotion_type) OVER (PARTITION BY dedupe_key ORDER BY last_seen_at DESC, execution_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS _pt
  FROM price_history
)
SELECT marketplace, item_id, url, title, price, original_price, discount_percent, seller, image_url, source,
       currency, category, category_name, _pt AS promotion_type, dedupe_key, execution_id, collected_at,
       inserted_at, _ls AS last_seen_at,
       CASE WHEN _n = 1 THEN collected_date ELSE CAST(timezone('UTC', collected_at) AS DATE) END AS collected_date
FROM ranked WHERE _first = 1

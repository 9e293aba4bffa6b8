-- Per item: distinct prices, range, first insert, last sighting and current price.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY last_seen_at DESC, collected_at DESC, dedupe_key, execution_id, inserted_at) AS _rn
    FROM price_history) WHERE _rn = 1
)
SELECT h.item_id, count(DISTINCT h.price) AS distinct_prices, min(h.price) AS min_price, max(h.price) AS max_price,
       min(h.inserted_at) AS first_inserted_at, max(h.last_seen_at) AS last_seen_at, any_value(cur.price) AS current_price
FROM price_history h JOIN cur USING (item_id)
GROUP BY h.item_id

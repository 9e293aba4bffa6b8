-- The ten items whose history prices spread the most, with their current price.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY last_seen_at DESC, collected_at DESC, dedupe_key, execution_id, inserted_at) AS _rn
    FROM price_history) WHERE _rn = 1
), r AS (
  SELECT item_id, min(price) AS min_price, max(price) AS max_price,
         CAST(round(min(price) * 100) AS HUGEINT) AS lo, CAST(round(max(price) * 100) AS HUGEINT) AS hi
  FROM price_history GROUP BY item_id HAVING count(DISTINCT price) > 1
)
SELECT r.item_id, cur.title, cur.category_name, r.min_price, r.max_price, cur.price AS current_price,
       CAST((2 * (r.hi - r.lo) * 1000 + r.hi) // (2 * r.hi) AS DOUBLE) / 10.0 AS spread_pct
FROM r JOIN cur USING (item_id)
ORDER BY spread_pct DESC, r.item_id LIMIT 10

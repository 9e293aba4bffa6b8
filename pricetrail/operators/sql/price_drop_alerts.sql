-- Current items priced below every other price they were seen at.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY last_seen_at DESC, collected_at DESC, dedupe_key, execution_id, inserted_at) AS _rn
    FROM price_history) WHERE _rn = 1
), lows AS (
  SELECT h.item_id, min(h.price) AS previous_low
  FROM price_history h JOIN cur c ON h.item_id = c.item_id AND h.dedupe_key <> c.dedupe_key
  GROUP BY h.item_id
)
SELECT c.item_id, c.title, c.category_name, c.price AS current_price, l.previous_low,
       CAST((2 * (CAST(round(l.previous_low * 100) AS HUGEINT) - CAST(round(c.price * 100) AS HUGEINT)) * 1000
             + CAST(round(l.previous_low * 100) AS HUGEINT)) // (2 * CAST(round(l.previous_low * 100) AS HUGEINT)) AS DOUBLE) / 10.0 AS drop_pct,
       c.last_seen_at
FROM cur c JOIN lows l USING (item_id)
WHERE c.price < l.previous_low

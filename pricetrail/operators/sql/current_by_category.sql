-- Per feed category of the current state: items, mean and largest discount.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY last_seen_at DESC, collected_at DESC, dedupe_key, execution_id, inserted_at) AS _rn
    FROM price_history) WHERE _rn = 1
), c AS (SELECT category_name, CAST(round(discount_percent * 100) AS BIGINT) AS d FROM cur)
SELECT category_name, count(*) AS items,
       CASE WHEN count(d) > 0 THEN sign(sum(d)) * ((2 * abs(sum(d)) + 10 * count(d)) // (20 * count(d))) / 10.0 END AS avg_discount_pct,
       CASE WHEN count(d) > 0 THEN sign(max(d)) * ((abs(max(d)) + 5) // 10) / 10.0 END AS max_discount_pct
FROM c GROUP BY category_name
ORDER BY items DESC, category_name

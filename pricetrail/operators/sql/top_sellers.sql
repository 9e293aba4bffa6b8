-- The ten sellers with the most current promotions.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY last_seen_at DESC, collected_at DESC, dedupe_key, execution_id, inserted_at) AS _rn
    FROM price_history) WHERE _rn = 1
), s AS (
  SELECT seller, CAST(round(discount_percent * 100) AS BIGINT) AS d FROM cur WHERE seller IS NOT NULL
)
SELECT seller, count(*) AS promotions,
       CASE WHEN count(d) > 0 THEN sign(sum(d)) * ((2 * abs(sum(d)) + 10 * count(d)) // (20 * count(d))) / 10.0 END AS avg_discount_pct
FROM s GROUP BY seller
ORDER BY promotions DESC, seller LIMIT 10

-- Per promotion type (no badge shown as COMUM): rows and mean discount.
WITH h AS (
  SELECT coalesce(promotion_type, 'COMUM') AS type, CAST(round(discount_percent * 100) AS BIGINT) AS d FROM price_history
)
SELECT type, count(*) AS promotions,
       CASE WHEN count(d) > 0 THEN sign(sum(d)) * ((2 * abs(sum(d)) + 10 * count(d)) // (20 * count(d))) / 10.0 END AS avg_discount_pct
FROM h GROUP BY type
ORDER BY promotions DESC, type

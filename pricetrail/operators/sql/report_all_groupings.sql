-- Rows, distinct items, mean and largest discount for every combination of category, badge and date; null means all.
WITH h AS (
  SELECT category_name, coalesce(promotion_type, 'COMUM') AS type, collected_date, item_id,
         CAST(round(discount_percent * 100) AS BIGINT) AS d
  FROM price_history
)
SELECT category_name, type, collected_date,
       count(*) AS promotions,
       count(DISTINCT item_id) AS distinct_items,
       CASE WHEN count(d) > 0 THEN sign(sum(d)) * ((2 * abs(sum(d)) + 10 * count(d)) // (20 * count(d))) / 10.0 END AS avg_discount_pct,
       CASE WHEN count(d) > 0 THEN sign(max(d)) * ((abs(max(d)) + 5) // 10) / 10.0 END AS max_discount_pct
FROM h GROUP BY CUBE (category_name, type, collected_date)
HAVING count(*) > 0

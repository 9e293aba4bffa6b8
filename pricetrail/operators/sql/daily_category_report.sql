-- The category report per UTC collection date.
WITH h AS (
  SELECT CAST(timezone('UTC', collected_at) AS DATE) AS collected_date, category_name, item_id,
         CAST(round(discount_percent * 100) AS BIGINT) AS d
  FROM price_history
)
SELECT collected_date, category_name, count(*) AS promotions, count(DISTINCT item_id) AS distinct_items,
       CASE WHEN count(d) > 0 THEN sign(sum(d)) * ((2 * abs(sum(d)) + 10 * count(d)) // (20 * count(d))) / 10.0 END AS avg_discount_pct
FROM h GROUP BY ALL ORDER BY collected_date, category_name

-- Rows per feed category and promotion type, long form.
SELECT category_name, coalesce(promotion_type, 'COMUM') AS type, count(*) AS promotions
FROM price_history GROUP BY ALL
ORDER BY category_name, promotions DESC, type

-- Items filed under two or more feed categories.
WITH pc AS (
  SELECT item_id, category, min(category_name) AS name, count(*) AS n FROM price_history GROUP BY item_id, category
)
SELECT item_id, list(category ORDER BY category) AS categories, list(name ORDER BY category) AS category_names,
       CAST(sum(n) AS BIGINT) AS rows
FROM pc GROUP BY item_id HAVING count(*) >= 2

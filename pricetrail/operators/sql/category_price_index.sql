-- Median current price per day and category, in percent of each item's first price.
WITH firsts AS (
  SELECT DISTINCT ON (item_id) item_id, price AS first_price FROM price_history ORDER BY item_id, collected_at, price
), days AS (
  SELECT h.*, unnest(generate_series(CAST(collected_at AS DATE), CAST(last_seen_at AS DATE), INTERVAL 1 DAY)) AS day
  FROM price_history h
), cur AS (
  SELECT DISTINCT ON (item_id, day) item_id, day, price, category_name FROM days
  ORDER BY item_id, day, collected_at DESC, price, category_name
)
SELECT CAST(day AS DATE) AS day, category_name, count(*) AS items,
       median(100 * CAST(price AS DOUBLE) / CAST(first_price AS DOUBLE)) AS price_index
FROM cur JOIN firsts USING (item_id) WHERE first_price <> 0
GROUP BY 1, 2

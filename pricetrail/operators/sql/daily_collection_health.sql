-- The collection health check per Sao Paulo calendar day.
WITH h AS (
  SELECT *, CAST(timezone('America/Sao_Paulo', collected_at) AS DATE) AS local_date,
         CAST(round(discount_percent * 100) AS BIGINT) AS d
  FROM price_history
)
SELECT local_date, count(*) AS row_count, count(DISTINCT item_id) AS distinct_items,
       count(DISTINCT execution_id) AS runs, count(DISTINCT source) AS sources,
       count(*) FILTER (WHERE discount_percent > 0) AS with_discount,
       CASE WHEN count(d) > 0 THEN sign(sum(d)) * ((2 * abs(sum(d)) + 10 * count(d)) // (20 * count(d))) / 10.0 END AS avg_discount_pct,
       timezone('America/Sao_Paulo', min(collected_at)) AS first_collected,
       timezone('America/Sao_Paulo', max(collected_at)) AS last_collected,
       count(*) FILTER (WHERE discount_percent > 0) = count(*) AS healthy
FROM h GROUP BY local_date ORDER BY local_date

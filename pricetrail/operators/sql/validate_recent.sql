-- Health check of the 24 hours up to the latest collection, times in Sao Paulo local time.
WITH a AS (SELECT max(collected_at) AS as_of FROM price_history),
w AS (SELECT h.* FROM price_history h, a WHERE h.collected_at >= a.as_of - INTERVAL 24 HOURS),
d AS (SELECT CAST(round(discount_percent * 100) AS BIGINT) AS d FROM w)
SELECT timezone('America/Sao_Paulo', (SELECT as_of FROM a)) AS queried_at,
       (SELECT count(*) FROM w) AS row_count,
       (SELECT count(DISTINCT item_id) FROM w) AS distinct_items,
       (SELECT count(DISTINCT execution_id) FROM w) AS runs,
       (SELECT count(DISTINCT source) FROM w) AS sources,
       (SELECT count(*) FILTER (WHERE discount_percent > 0) FROM w) AS with_discount,
       (SELECT CASE WHEN count(d) > 0 THEN sign(sum(d)) * ((2 * abs(sum(d)) + 10 * count(d)) // (20 * count(d))) / 10.0 END FROM d) AS avg_discount_pct,
       (SELECT timezone('America/Sao_Paulo', min(collected_at)) FROM w) AS first_collected,
       (SELECT timezone('America/Sao_Paulo', max(collected_at)) FROM w) AS last_collected,
       (SELECT count(*) FILTER (WHERE discount_percent > 0) = count(*) FROM w) AS healthy

-- Category id and display name of every feed URL seen in captures or requests.
WITH src AS (
  SELECT source FROM captures UNION SELECT unnest(sources) AS source FROM collect_requests
), ids AS (
  SELECT source, nullif(regexp_extract(source, '[?&]category=(MLB[0-9]+)', 1), '') AS cid FROM src WHERE source IS NOT NULL
)
SELECT i.source, coalesce(i.cid, 'GERAL') AS category,
       CASE WHEN i.cid IS NULL THEN 'Ofertas (geral)' ELSE coalesce(c.category_name, i.cid) END AS category_name
FROM ids i LEFT JOIN (SELECT category, min(category_name) AS category_name FROM categories GROUP BY category) c
  ON c.category = i.cid

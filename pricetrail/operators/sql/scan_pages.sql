-- Captured pages a run requested: listed sources, pages 1 to max_pages, one row per capture.
WITH settings AS (
  SELECT i.execution_id,
         CASE WHEN r.execution_id IS NOT NULL THEN r.sources ELSE (
           SELECT list(source ORDER BY idx, source) FROM (
             SELECT source, min(source_idx) AS idx FROM captures c2 WHERE c2.execution_id = i.execution_id GROUP BY source)
         ) END AS sources,
         CASE WHEN r.execution_id IS NULL OR r.max_pages IS NULL OR r.max_pages = 0 THEN 5 ELSE r.max_pages END AS max_pages
  FROM (SELECT DISTINCT execution_id FROM captures) i LEFT JOIN collect_requests r USING (execution_id)
), allowed AS (
  SELECT DISTINCT execution_id, unnest(sources) AS source, max_pages FROM settings
)
SELECT DISTINCT c.* FROM captures c JOIN allowed a ON c.execution_id = a.execution_id AND c.source = a.source
WHERE c.page BETWEEN 1 AND a.max_pages

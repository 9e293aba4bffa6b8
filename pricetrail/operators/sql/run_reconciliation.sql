-- Requested runs matched against captured pages and landed batches.
WITH ids AS (
  SELECT execution_id FROM collect_requests UNION SELECT execution_id FROM captures UNION SELECT execution_id FROM staged_offers
), cap AS (SELECT execution_id, count(DISTINCT capture_id) AS n FROM captures GROUP BY execution_id),
stg AS (SELECT execution_id, count(*) AS n FROM staged_offers GROUP BY execution_id)
SELECT i.execution_id, r.execution_id IS NOT NULL AS requested, c.n IS NOT NULL AS captured, s.n IS NOT NULL AS staged,
       r.persist, coalesce(c.n, 0) AS captured_pages, coalesce(s.n, 0) AS staged_rows
FROM ids i LEFT JOIN collect_requests r USING (execution_id) LEFT JOIN cap c USING (execution_id)
LEFT JOIN stg s USING (execution_id)

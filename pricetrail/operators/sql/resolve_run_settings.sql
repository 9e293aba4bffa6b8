-- Effective settings of every requested or captured run.
WITH cap AS (
  SELECT execution_id, count(DISTINCT capture_id) AS pages, max(collected_at) AS last_capture FROM captures GROUP BY execution_id
), cap_src AS (
  SELECT execution_id, list(source ORDER BY idx, source) AS sources FROM (
    SELECT execution_id, source, min(source_idx) AS idx FROM captures GROUP BY execution_id, source
  ) GROUP BY execution_id
), ids AS (
  SELECT execution_id FROM collect_requests UNION SELECT execution_id FROM captures
)
SELECT i.execution_id,
       r.execution_id IS NOT NULL AS has_request,
       CASE WHEN r.execution_id IS NOT NULL THEN r.sources ELSE s.sources END AS sources,
       CAST(CASE WHEN r.execution_id IS NULL OR r.max_pages IS NULL OR r.max_pages = 0 THEN 5 ELSE r.max_pages END AS INTEGER) AS max_pages,
       CASE WHEN r.execution_id IS NOT NULL THEN r.persist ELSE true END AS persist,
       CASE WHEN r.execution_id IS NULL THEN c.last_capture
            WHEN r.persist AND r.merge_at IS NOT NULL THEN r.merge_at
            WHEN r.persist THEN c.last_capture END AS effective_merge_at,
       coalesce(c.pages, 0) AS captured_pages
FROM ids i LEFT JOIN collect_requests r USING (execution_id) LEFT JOIN cap c USING (execution_id)
LEFT JOIN cap_src s USING (execution_id)

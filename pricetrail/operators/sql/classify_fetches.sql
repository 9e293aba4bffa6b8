-- Every distinct capture labelled ok, transient or permanent, as the retry rule would.
SELECT DISTINCT capture_id, execution_id, source, page, status_code,
  CASE WHEN status_code IS NULL OR status_code IN (429, 500, 502, 503, 504) THEN 'transient'
       WHEN status_code BETWEEN 200 AND 399 THEN 'ok'
       ELSE 'permanent' END AS fetch_class
FROM captures

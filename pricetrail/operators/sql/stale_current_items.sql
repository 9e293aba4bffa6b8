-- Current items not seen for 72 hours before the latest sighting in the history.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY last_seen_at DESC, collected_at DESC, dedupe_key, execution_id, inserted_at) AS _rn
    FROM price_history) WHERE _rn = 1
), a AS (SELECT max(epoch_us(last_seen_at)) AS as_of FROM price_history)
SELECT item_id, dedupe_key, price, category_name, last_seen_at,
       CAST(floor((a.as_of - epoch_us(last_seen_at)) / 3600000000) AS BIGINT) AS idle_hours
FROM cur, a
WHERE epoch_us(last_seen_at) < a.as_of - 72 * 3600000000

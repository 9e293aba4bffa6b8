-- Current state: per item, the history row seen last.
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY item_id
    ORDER BY last_seen_at DESC, collected_at DESC, dedupe_key, execution_id, inserted_at
  ) AS _rn
  FROM price_history
) WHERE _rn = 1

-- Each accepted batch reduced to its latest row per key.
WITH checked AS (
  SELECT *,
    CASE
      WHEN marketplace IS NULL THEN 'missing:marketplace'
      WHEN item_id IS NULL THEN 'missing:item_id'
      WHEN url IS NULL THEN 'missing:url'
      WHEN title IS NULL THEN 'missing:title'
      WHEN price IS NULL THEN 'missing:price'
      WHEN source IS NULL THEN 'missing:source'
      WHEN currency IS NULL THEN 'missing:currency'
      WHEN category IS NULL THEN 'missing:category'
      WHEN category_name IS NULL THEN 'missing:category_name'
      WHEN dedupe_key IS NULL THEN 'missing:dedupe_key'
      WHEN execution_id IS NULL THEN 'missing:execution_id'
      WHEN collected_at IS NULL THEN 'missing:collected_at'
      WHEN NOT regexp_matches(price, '^[+-]?[0-9]+(\.[0-9]+)?$') OR TRY_CAST(price AS DECIMAL(18,2)) IS NULL
        THEN 'bad_value:price'
      WHEN original_price IS NOT NULL AND (NOT regexp_matches(original_price, '^[+-]?[0-9]+(\.[0-9]+)?$')
        OR TRY_CAST(original_price AS DECIMAL(18,2)) IS NULL) THEN 'bad_value:original_price'
      WHEN NOT regexp_matches(collected_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
        OR TRY_CAST(collected_at AS TIMESTAMPTZ) IS NULL THEN 'bad_value:collected_at'
      WHEN NOT regexp_matches(collected_at, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN 'no_zone'
    END AS problem
  FROM staged_offers
),
verdicts AS (
  SELECT execution_id, count(*) AS batch_rows, bool_and(problem IS NULL) AS accepted FROM checked GROUP BY execution_id
),
typed AS (
  SELECT marketplace, item_id, url, title, CAST(price AS DECIMAL(18,2)) AS price,
         CAST(original_price AS DECIMAL(18,2)) AS original_price, discount_percent, seller, image_url, source,
         currency, category, category_name, promotion_type, dedupe_key, execution_id,
         CAST(collected_at AS TIMESTAMPTZ) AS collected_at
  FROM checked WHERE execution_id IN (SELECT execution_id FROM verdicts WHERE accepted)
),
times AS (
  SELECT t.execution_id, coalesce(any_value(q.merge_at), max(t.collected_at)) AS merge_at
  FROM typed t LEFT JOIN collect_requests q USING (execution_id) GROUP BY t.execution_id
),
reduced AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY execution_id, dedupe_key
      ORDER BY collected_at DESC, marketplace NULLS FIRST, item_id NULLS FIRST, url NULLS FIRST, title NULLS FIRST,
               price NULLS FIRST, original_price NULLS FIRST, discount_percent NULLS FIRST, seller NULLS FIRST,
               image_url NULLS FIRST, source NULLS FIRST, currency NULLS FIRST, category NULLS FIRST,
               category_name NULLS FIRST, promotion_type NULLS FIRST) AS _rn
    FROM typed) WHERE _rn = 1
),
batches AS (SELECT r.*, t.merge_at FROM reduced r JOIN times t USING (execution_id))
SELECT * EXCLUDE (merge_at) FROM batches

-- Each landed row with its first failing staged-contract check.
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
)
SELECT execution_id, dedupe_key, collected_at, problem IS NULL AS ok, problem FROM checked

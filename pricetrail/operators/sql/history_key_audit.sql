-- History rows breaking the history's rules, one row per row and problem.
WITH h AS (
  SELECT *, count(*) OVER (PARTITION BY dedupe_key) AS _n,
         CAST(round(price * 100) AS HUGEINT) AS pc, CAST(round(original_price * 100) AS HUGEINT) AS oc
  FROM price_history
), checks AS (
  SELECT dedupe_key, execution_id, inserted_at, [
    CASE WHEN _n > 1 THEN 'repeated_key' END,
    CASE WHEN dedupe_key IS DISTINCT FROM (marketplace || '_' || item_id || '_' || CAST(price AS VARCHAR)) THEN 'key_mismatch' END,
    CASE WHEN discount_percent IS DISTINCT FROM (
      CASE WHEN original_price > price THEN CAST(printf('%.2f', CAST((oc - pc) * 100 AS DOUBLE) / CAST(oc AS DOUBLE)) AS DOUBLE) END
    ) THEN 'discount_mismatch' END,
    CASE WHEN original_price IS NULL OR NOT (original_price > price) THEN 'not_promotion' END,
    CASE WHEN collected_date IS DISTINCT FROM CAST(timezone('UTC', collected_at) AS DATE) THEN 'date_mismatch' END
  ] AS problems
  FROM h
)
SELECT dedupe_key, execution_id, inserted_at, problem FROM (
  SELECT dedupe_key, execution_id, inserted_at, unnest(problems) AS problem FROM checks
) WHERE problem IS NOT NULL

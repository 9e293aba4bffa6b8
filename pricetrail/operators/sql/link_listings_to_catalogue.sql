-- Listings with the catalogue item whose title has at least four fifths of the words in common.
WITH cur AS (
  SELECT item_id, price, list_filter(list_distinct(regexp_split_to_array(lower(title), '[\s\x{A0}\x{0B}]+')), lambda w: w <> '') AS words FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY last_seen_at DESC, collected_at DESC, dedupe_key, execution_id, inserted_at) AS _rn
    FROM price_history) WHERE _rn = 1
), pairs AS (
  SELECT l.item_id, c.item_id AS catalogue_id, l.price, c.price AS catalogue_price,
         len(list_intersect(l.words, c.words)) AS shared, len(l.words) + len(c.words) AS total
  FROM cur l JOIN cur c ON l.item_id LIKE 'MLB-%' AND c.item_id NOT LIKE 'MLB-%'
   AND 5 * least(len(l.words), len(c.words)) >= 4 * greatest(len(l.words), len(c.words))
)
SELECT DISTINCT ON (item_id) item_id, catalogue_id, shared / (total - shared) AS similarity, price, catalogue_price
FROM pairs WHERE 5 * shared >= 4 * (total - shared) AND shared > 0
ORDER BY item_id, shared / (total - shared) DESC, catalogue_price, catalogue_id

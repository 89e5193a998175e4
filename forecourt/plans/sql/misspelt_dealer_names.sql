-- All pairs of dealer names in bronze whose three-character pieces overlap by 0.7 or more.
WITH f AS (
  SELECT lower(trim(regexp_replace(nfc_normalize(DealerName), '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS name, Dealer_ID
  FROM bronze_sales
), s AS (
  SELECT name, count(*) AS sales, list(DISTINCT Dealer_ID) FILTER (Dealer_ID IS NOT NULL) AS ids,
         list_distinct(list_transform(range(1, greatest(length(name) - 2, 1) + 1), lambda i: name[i:i + 2])) AS pieces
  FROM f WHERE name <> '' GROUP BY name
), p AS (
  SELECT a.name AS name_a, b.name AS name_b, a.sales AS sales_a, b.sales AS sales_b, len(list_intersect(a.pieces, b.pieces)) AS shared,
         len(a.pieces) + len(b.pieces) AS n, coalesce(len(list_intersect(a.ids, b.ids)) > 0, false) AS same_dealer
  FROM s a JOIN s b ON a.name < b.name
)
SELECT name_a, name_b, shared / (n - shared) AS similarity, sales_a, sales_b, same_dealer FROM p WHERE 10 * shared >= 7 * (n - shared)

-- Children, descendants, taxable descendants and height of every code.
WITH RECURSIVE c(ancestor, descendant, depth) AS (
  SELECT parent_id, code_id, 0 FROM tariff_codes
  UNION ALL
  SELECT c.ancestor, t.code_id, c.depth + 1 FROM c JOIN tariff_codes t ON t.parent_id = c.descendant
), agg AS (
  SELECT c.ancestor, count(*) FILTER (WHERE c.depth = 0) AS children, count(*) AS descendants,
         count(*) FILTER (WHERE t.is_taxable) AS taxable_descendants, max(c.depth) + 1 AS height
  FROM c JOIN tariff_codes t ON t.code_id = c.descendant GROUP BY 1
)
SELECT t.code_id, CAST(coalesce(children, 0) AS BIGINT) AS children, CAST(coalesce(descendants, 0) AS BIGINT) AS descendants,
       CAST(coalesce(taxable_descendants, 0) AS BIGINT) AS taxable_descendants, CAST(coalesce(height, 0) AS INTEGER) AS height
FROM tariff_codes t LEFT JOIN agg ON agg.ancestor = t.code_id

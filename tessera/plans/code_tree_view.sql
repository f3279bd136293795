-- One row per reachable code for a tree browser.
WITH RECURSIVE p AS (
  SELECT code_id, 1 AS level, CAST('' AS VARCHAR) AS path
  FROM tariff_codes WHERE parent_id = (SELECT min(parent_id) FROM tariff_codes)
  UNION ALL
  SELECT t.code_id, p.level + 1, p.path || ' ' || t.description FROM tariff_codes t JOIN p ON t.parent_id = p.code_id
), c(ancestor, descendant) AS (
  SELECT parent_id, code_id FROM tariff_codes
  UNION ALL
  SELECT c.ancestor, t.code_id FROM c JOIN tariff_codes t ON t.parent_id = c.descendant
), d AS (SELECT ancestor, count(*) AS descendants FROM c GROUP BY 1),
k AS (SELECT parent_id, count(*) AS children FROM tariff_codes GROUP BY 1)
SELECT t.code_id, t.parent_id, CAST(p.level AS INTEGER) AS level, p.path, t.description, t.is_taxable, t.system_id,
       CAST(coalesce(k.children, 0) AS BIGINT) AS children, CAST(coalesce(d.descendants, 0) AS BIGINT) AS descendants
FROM p JOIN tariff_codes t USING (code_id)
LEFT JOIN k ON k.parent_id = t.code_id LEFT JOIN d ON d.ancestor = t.code_id

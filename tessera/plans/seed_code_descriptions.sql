-- The document table after seeding taxable reachable codes with their paths.
WITH RECURSIVE p AS (
  SELECT code_id, is_taxable, CAST('' AS VARCHAR) AS path
  FROM tariff_codes WHERE parent_id = (SELECT min(parent_id) FROM tariff_codes)
  UNION ALL
  SELECT t.code_id, t.is_taxable, p.path || ' ' || t.description FROM tariff_codes t JOIN p ON t.parent_id = p.code_id
), s AS (SELECT code_id, path FROM p WHERE is_taxable)
SELECT code_id, path AS description FROM s
UNION ALL
SELECT code_id, description FROM code_docs WHERE code_id NOT IN (SELECT code_id FROM s)

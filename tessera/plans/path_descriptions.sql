-- Inherited description of every code reachable from a root.
WITH RECURSIVE p AS (
  SELECT code_id, parent_id AS root_parent_id, is_taxable, CAST('' AS VARCHAR) AS description
  FROM tariff_codes WHERE parent_id = (SELECT min(parent_id) FROM tariff_codes)
  UNION ALL
  SELECT t.code_id, p.root_parent_id, t.is_taxable, p.description || ' ' || t.description
  FROM tariff_codes t JOIN p ON t.parent_id = p.code_id
)
SELECT code_id, root_parent_id, is_taxable, description FROM p

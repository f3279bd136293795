-- Every code below each root, with its depth and the branch size.
WITH RECURSIVE b AS (
  SELECT r.code_id AS root_code_id, t.code_id, 0 AS depth, t.is_taxable
  FROM tariff_codes r JOIN tariff_codes t ON t.parent_id = r.code_id
  WHERE r.parent_id = (SELECT min(parent_id) FROM tariff_codes)
  UNION ALL
  SELECT b.root_code_id, t.code_id, b.depth + 1, t.is_taxable FROM b JOIN tariff_codes t ON t.parent_id = b.code_id
)
SELECT root_code_id, code_id, CAST(depth AS INTEGER) AS depth, is_taxable,
       CAST(count(*) OVER (PARTITION BY root_code_id) AS BIGINT) AS branch_size
FROM b

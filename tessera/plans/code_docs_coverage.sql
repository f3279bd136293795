-- Documents compared with the taxable codes reachable from a root.
WITH RECURSIVE r AS (
  SELECT code_id FROM tariff_codes WHERE parent_id = (SELECT min(parent_id) FROM tariff_codes)
  UNION ALL
  SELECT t.code_id FROM tariff_codes t JOIN r ON t.parent_id = r.code_id
)
SELECT t.code_id, 'missing_doc' AS status FROM tariff_codes t
WHERE t.is_taxable AND t.code_id IN (SELECT code_id FROM r) AND t.code_id NOT IN (SELECT code_id FROM code_docs)
UNION ALL
SELECT d.code_id, CASE WHEN t.code_id IS NULL THEN 'unknown_code' WHEN NOT t.is_taxable THEN 'not_taxable' ELSE 'unreachable' END
FROM code_docs d LEFT JOIN tariff_codes t USING (code_id)
WHERE t.code_id IS NULL OR NOT t.is_taxable OR d.code_id NOT IN (SELECT code_id FROM r)

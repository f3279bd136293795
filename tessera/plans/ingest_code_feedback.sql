-- Queue rows meeting the queue's constraints.
SELECT f.id, f.code_id, f.description FROM code_feedback f
WHERE f.code_id IN (SELECT code_id FROM tariff_codes)
  AND (f.description IS NULL OR length(f.description) <= 8000)
  AND f.id IN (SELECT id FROM code_feedback GROUP BY id HAVING count(*) = 1)

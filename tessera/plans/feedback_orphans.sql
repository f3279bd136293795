-- Queued rows whose code is not in the code tree.
SELECT id, code_id, description FROM code_feedback f
WHERE NOT EXISTS (SELECT 1 FROM tariff_codes t WHERE t.code_id = f.code_id)

-- Key, NULL and length violations of the queue and the document table.
SELECT 'code_feedback' AS table_name, id AS key_value, 'duplicate_key' AS problem FROM code_feedback WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'code_feedback', id, 'null_key' FROM code_feedback WHERE id IS NULL
UNION ALL SELECT 'code_feedback', id, 'null_code' FROM code_feedback WHERE code_id IS NULL
UNION ALL SELECT 'code_feedback', id, 'too_long' FROM code_feedback WHERE length(description) > 8000
UNION ALL SELECT 'code_docs', code_id, 'duplicate_key' FROM code_docs WHERE code_id IS NOT NULL GROUP BY code_id HAVING count(*) > 1
UNION ALL SELECT 'code_docs', code_id, 'null_key' FROM code_docs WHERE code_id IS NULL

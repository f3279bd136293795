-- Queued codes without a document.
SELECT code_id, CAST(count(*) AS BIGINT) AS feedback_rows, CAST(count(description) AS BIGINT) AS non_null_texts
FROM code_feedback WHERE code_id NOT IN (SELECT code_id FROM code_docs) GROUP BY code_id

-- Documents with every queued text appended; no document is added.
WITH f AS (
  SELECT code_id, coalesce(string_agg(' ' || description, '' ORDER BY id), '') AS t
  FROM code_feedback WHERE id <= (SELECT max(id) FROM code_feedback) GROUP BY code_id
)
SELECT d.code_id, CASE WHEN f.code_id IS NULL THEN d.description ELSE coalesce(d.description, '') || f.t END AS description
FROM code_docs d LEFT JOIN f USING (code_id)

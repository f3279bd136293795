-- Each code's queued texts, one space before each, in id order.
SELECT code_id, coalesce(string_agg(' ' || description, '' ORDER BY id), '') AS feedback_text,
       CAST(count(*) AS BIGINT) AS pieces
FROM code_feedback WHERE id <= (SELECT max(id) FROM code_feedback) GROUP BY code_id

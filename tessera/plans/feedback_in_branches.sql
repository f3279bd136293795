-- Queued feedback of every code and of its whole branch, by walking up from each code.
WITH RECURSIVE own AS (
  SELECT code_id, count(*) AS n FROM code_feedback GROUP BY code_id
), above AS (
  SELECT code_id AS below, code_id AS code_id FROM tariff_codes
  UNION ALL
  SELECT a.below, p.code_id FROM above a JOIN tariff_codes c ON c.code_id = a.code_id JOIN tariff_codes p ON p.code_id = c.parent_id
)
SELECT a.code_id, count(*) - 1 AS descendants,
       CAST(coalesce(max(o.n) FILTER (WHERE a.below = a.code_id), 0) AS BIGINT) AS feedback_rows,
       CAST(coalesce(sum(o.n), 0) AS BIGINT) AS branch_feedback_rows
FROM above a LEFT JOIN own o ON o.code_id = a.below GROUP BY a.code_id

-- Queued feedback per root branch, the root's own feedback included.
WITH RECURSIVE b AS (
  SELECT code_id AS root_code_id, code_id FROM tariff_codes WHERE parent_id = (SELECT min(parent_id) FROM tariff_codes)
  UNION ALL
  SELECT b.root_code_id, t.code_id FROM b JOIN tariff_codes t ON t.parent_id = b.code_id
), f AS (SELECT code_id, count(*) AS n, count(*) FILTER (WHERE description IS NULL) AS nulls FROM code_feedback GROUP BY 1)
SELECT root_code_id, CAST(sum(n) AS BIGINT) AS feedback_rows, CAST(count(*) AS BIGINT) AS codes_with_feedback,
       CAST(sum(nulls) AS BIGINT) AS null_texts
FROM f JOIN b USING (code_id) GROUP BY root_code_id

-- Pending feedback summarized per code.
SELECT f.code_id, CAST(count(*) AS BIGINT) AS feedback_rows,
  CAST(count(*) FILTER (WHERE f.description IS NULL) AS BIGINT) AS null_texts,
  CAST(count(*) FILTER (WHERE regexp_matches(f.description, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')) AS BIGINT) AS blank_texts,
  CAST(count(DISTINCT f.description) AS BIGINT) AS distinct_texts,
  CAST(coalesce(sum(length(f.description)), 0) AS BIGINT) AS total_chars,
  min(f.id) AS first_id, max(f.id) AS last_id,
  bool_or(t.code_id IS NOT NULL) AS known, any_value(t.is_taxable) AS is_taxable
FROM code_feedback f LEFT JOIN tariff_codes t USING (code_id) GROUP BY f.code_id

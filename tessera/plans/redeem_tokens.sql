-- Tokens after charging each completed non-viral download.
WITH done AS (
  SELECT token_id, count(DISTINCT request_id) AS n FROM (SELECT DISTINCT * FROM play_signals)
  WHERE mode = 'download' AND kind = 'end' AND outcome = 'eof' GROUP BY token_id
)
SELECT t.token_id, t.uses AS uses_before, CAST(coalesce(d.n, 0) AS BIGINT) AS completions,
       t.uses + coalesce(d.n, 0) AS uses_after, t.max_uses, t.uses + coalesce(d.n, 0) >= t.max_uses AS exhausted
FROM download_tokens t LEFT JOIN done d USING (token_id)

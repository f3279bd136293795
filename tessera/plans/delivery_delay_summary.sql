-- Pacing per stream.
WITH a AS (
  SELECT request_id, seq, bytes, elapsed_ms,
         CAST(sum(bytes) OVER (PARTITION BY request_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS DOUBLE) * 8
           - CAST(elapsed_ms AS DOUBLE) * bit_rate * (CASE WHEN mode LIKE '%radio' THEN 1.0 WHEN mode = 'sample' THEN 1.5 ELSE 1.25 END) AS ahead,
         bit_rate * (CASE WHEN mode LIKE '%radio' THEN 1.0 WHEN mode = 'sample' THEN 1.5 ELSE 1.25 END) AS rate
  FROM chunk_log
), d AS (SELECT *, CASE WHEN ahead > 0 THEN CAST(trunc(ahead / rate) AS BIGINT) END AS delay FROM a)
SELECT request_id, CAST(count(*) AS BIGINT) AS chunks, CAST(sum(bytes) AS BIGINT) AS sent_bytes,
       CAST(count(delay) AS BIGINT) AS chunks_ahead, max(delay) AS max_delay_ms,
       CAST(coalesce(sum(delay), 0) AS BIGINT) AS total_delay_ms, arg_max(elapsed_ms, seq) AS last_elapsed_ms
FROM d GROUP BY request_id

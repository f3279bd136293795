-- Each logged chunk against the paced rate.
WITH a AS (
  SELECT request_id, seq, sum(bytes) OVER (PARTITION BY request_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS sent, elapsed_ms, bit_rate,
         CASE WHEN mode LIKE '%radio' THEN 1.0 WHEN mode = 'sample' THEN 1.5 ELSE 1.25 END AS ratio
  FROM chunk_log
)
SELECT request_id, seq, CAST(sent AS BIGINT) AS sent_bytes,
       CAST(sent AS DOUBLE) * 8 - CAST(elapsed_ms AS DOUBLE) * bit_rate * ratio AS ahead_bits,
       CASE WHEN CAST(sent AS DOUBLE) * 8 - CAST(elapsed_ms AS DOUBLE) * bit_rate * ratio > 0
            THEN CAST(trunc((CAST(sent AS DOUBLE) * 8 - CAST(elapsed_ms AS DOUBLE) * bit_rate * ratio) / (bit_rate * ratio)) AS BIGINT) END AS delay_ms
FROM a

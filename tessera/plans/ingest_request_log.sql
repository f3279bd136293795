-- The request log with copies collapsed and the UTC request date.
SELECT DISTINCT ON (request_id) request_id, session_id, ts, url, cookies, forwarded_for, remote_addr,
       CAST(ts AT TIME ZONE 'UTC' AS DATE) AS request_date
FROM media_requests

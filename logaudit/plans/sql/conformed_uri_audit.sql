-- The per-URI audit rows a keyed table accepts: every key but NULL.
SELECT uri,
       count(*) AS total_accesses,
       count(DISTINCT client_ip) AS unique_visitors,
       avg(response_size_bytes) AS avg_response_size,
       count(*) FILTER (WHERE status_code = 200) AS success_count,
       count(*) FILTER (WHERE status_code >= 400) AS error_count,
       TIMESTAMPTZ '2026-04-01 00:00:00+00' AS processed_at
FROM request_log
WHERE uri IS NOT NULL
GROUP BY uri

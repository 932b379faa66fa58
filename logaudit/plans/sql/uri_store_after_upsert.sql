-- The stored URI table after writing the audit of every request_log row.
WITH fresh AS (
  SELECT uri,
         count(*) AS total_accesses,
         count(DISTINCT client_ip) AS unique_visitors,
         avg(response_size_bytes) AS avg_response_size,
         count(*) FILTER (WHERE status_code = 200) AS success_count,
         count(*) FILTER (WHERE status_code >= 400) AS error_count,
         TIMESTAMPTZ '2026-04-01 00:00:00+00' AS processed_at
  FROM request_log WHERE uri IS NOT NULL GROUP BY uri
)
SELECT * FROM fresh
UNION ALL
SELECT uri, total_accesses, unique_visitors, avg_response_size, success_count, error_count, processed_at
FROM uri_audit_store WHERE uri NOT IN (SELECT uri FROM fresh)

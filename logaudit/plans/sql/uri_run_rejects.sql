-- The NULL-uri aggregate row of one request run over the pending objects, with the run id.
WITH pending AS (
  SELECT l.path
  FROM landing_files l
  WHERE l.log_type = 'requests'
    AND regexp_matches(l.path, '^s3a://lg-requests-landing/raw/logs/[^/_.][^/]*\.csv$')
    AND NOT EXISTS (SELECT 1 FROM ingest_ledger g
                    WHERE g.path = l.path AND g.size_bytes = l.size_bytes AND g.modified_at = l.modified_at)
)
SELECT uri,
       count(*) AS total_accesses,
       count(DISTINCT client_ip) AS unique_visitors,
       avg(response_size_bytes) AS avg_response_size,
       count(*) FILTER (WHERE status_code = 200) AS success_count,
       count(*) FILTER (WHERE status_code >= 400) AS error_count,
       TIMESTAMPTZ '2026-04-01 00:00:00+00' AS processed_at,
       (SELECT max(run_id) + 1 FROM ingest_ledger) AS run_id
FROM request_log
WHERE source_file IN (SELECT path FROM pending) AND uri IS NULL
GROUP BY uri

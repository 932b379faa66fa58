-- Landing objects processed before, but never in their listed version.
SELECT l.path, l.log_type, l.size_bytes, l.modified_at, max(g.run_id) AS last_run_id
FROM landing_files l
JOIN ingest_ledger g ON g.path = l.path
WHERE (l.log_type = 'requests' AND regexp_matches(l.path, '^s3a://lg-requests-landing/raw/logs/[^/_.][^/]*\.csv$'))
   OR (l.log_type = 'shop' AND regexp_matches(l.path, '^s3a://lg-shop-landing/raw/logs/[^/_.][^/]*\.csv$'))
GROUP BY l.path, l.log_type, l.size_bytes, l.modified_at
HAVING count(*) FILTER (WHERE g.size_bytes = l.size_bytes AND g.modified_at = l.modified_at) = 0

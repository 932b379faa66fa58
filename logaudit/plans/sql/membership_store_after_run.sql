-- The stored membership table after one e-commerce run over the pending objects.
WITH pending AS (
  SELECT l.path
  FROM landing_files l
  WHERE l.log_type = 'shop'
    AND regexp_matches(l.path, '^s3a://lg-shop-landing/raw/logs/[^/_.][^/]*\.csv$')
    AND NOT EXISTS (SELECT 1 FROM ingest_ledger g
                    WHERE g.path = l.path AND g.size_bytes = l.size_bytes AND g.modified_at = l.modified_at)
), fresh AS (
  SELECT membership, count(*) AS total_accesses, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS processed_at
  FROM shop_access_log
  WHERE source_file IN (SELECT path FROM pending) AND membership IS NOT NULL
  GROUP BY membership
)
SELECT * FROM fresh
UNION ALL
SELECT membership, total_accesses, processed_at
FROM membership_audit_store WHERE membership NOT IN (SELECT membership FROM fresh)

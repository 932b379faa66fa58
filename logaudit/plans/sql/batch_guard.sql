-- Per log type: pending objects, rows in them, and whether a run has anything to do.
WITH pending AS (
  SELECT l.path, l.log_type
  FROM landing_files l
  WHERE ((l.log_type = 'requests' AND regexp_matches(l.path, '^s3a://lg-requests-landing/raw/logs/[^/_.][^/]*\.csv$'))
      OR (l.log_type = 'shop' AND regexp_matches(l.path, '^s3a://lg-shop-landing/raw/logs/[^/_.][^/]*\.csv$')))
    AND NOT EXISTS (SELECT 1 FROM ingest_ledger g
                    WHERE g.path = l.path AND g.size_bytes = l.size_bytes AND g.modified_at = l.modified_at)
), batch AS (
  SELECT 'requests' AS log_type, count(*) AS batch_rows FROM request_log
  WHERE source_file IN (SELECT path FROM pending WHERE log_type = 'requests')
  UNION ALL
  SELECT 'shop', count(*) FROM shop_access_log
  WHERE source_file IN (SELECT path FROM pending WHERE log_type = 'shop')
)
SELECT b.log_type,
       (SELECT count(*) FROM pending p WHERE p.log_type = b.log_type) AS pending_objects,
       b.batch_rows,
       b.batch_rows > 0 AS has_rows
FROM batch b

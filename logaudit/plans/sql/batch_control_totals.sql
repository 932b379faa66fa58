-- Per log type: rows of the pending batch, with and without a usable key.
WITH pending AS (
  SELECT l.path, l.log_type
  FROM landing_files l
  WHERE ((l.log_type = 'requests' AND regexp_matches(l.path, '^s3a://lg-requests-landing/raw/logs/[^/_.][^/]*\.csv$'))
      OR (l.log_type = 'shop' AND regexp_matches(l.path, '^s3a://lg-shop-landing/raw/logs/[^/_.][^/]*\.csv$')))
    AND NOT EXISTS (SELECT 1 FROM ingest_ledger g
                    WHERE g.path = l.path AND g.size_bytes = l.size_bytes AND g.modified_at = l.modified_at)
)
SELECT 'requests' AS log_type, count(*) AS batch_rows,
       count(*) FILTER (WHERE uri IS NOT NULL) AS keyed_rows,
       count(*) FILTER (WHERE uri IS NULL) AS null_key_rows
FROM request_log WHERE source_file IN (SELECT path FROM pending WHERE log_type = 'requests')
UNION ALL
SELECT 'shop', count(*),
       count(*) FILTER (WHERE membership IS NOT NULL),
       count(*) FILTER (WHERE membership IS NULL)
FROM shop_access_log WHERE source_file IN (SELECT path FROM pending WHERE log_type = 'shop')

-- Landing objects whose listed version no ledger row records.
SELECT l.path, l.log_type, l.size_bytes, l.modified_at
FROM landing_files l
WHERE ((l.log_type = 'requests' AND regexp_matches(l.path, '^s3a://lg-requests-landing/raw/logs/[^/_.][^/]*\.csv$'))
    OR (l.log_type = 'shop' AND regexp_matches(l.path, '^s3a://lg-shop-landing/raw/logs/[^/_.][^/]*\.csv$')))
  AND NOT EXISTS (SELECT 1 FROM ingest_ledger g
                  WHERE g.path = l.path AND g.size_bytes = l.size_bytes AND g.modified_at = l.modified_at)

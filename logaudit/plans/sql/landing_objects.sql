-- Listed objects that each log type's '<root>/raw/logs/*.csv' read takes.
SELECT path, log_type
FROM landing_files
WHERE (log_type = 'requests' AND regexp_matches(path, '^s3a://lg-requests-landing/raw/logs/[^/_.][^/]*\.csv$'))
   OR (log_type = 'shop' AND regexp_matches(path, '^s3a://lg-shop-landing/raw/logs/[^/_.][^/]*\.csv$'))

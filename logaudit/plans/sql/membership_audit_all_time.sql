-- Per-membership counts over every object the e-commerce job ever reads.
SELECT membership,
       count(*) AS total_accesses,
       TIMESTAMPTZ '2026-04-01 00:00:00+00' AS processed_at
FROM shop_access_log
WHERE regexp_matches(source_file, '^s3a://lg-shop-landing/(raw|archive)/logs/[^/_.][^/]*\.csv$')
GROUP BY membership

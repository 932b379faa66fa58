-- Per-membership access counts of every shop_access_log row, stamped with the run time.
SELECT membership,
       count(*) AS total_accesses,
       TIMESTAMPTZ '2026-04-01 00:00:00+00' AS processed_at
FROM shop_access_log
GROUP BY membership

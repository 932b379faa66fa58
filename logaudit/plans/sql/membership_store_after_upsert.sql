-- The stored membership table after writing the counts of every shop_access_log row.
WITH fresh AS (
  SELECT membership, count(*) AS total_accesses, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS processed_at
  FROM shop_access_log WHERE membership IS NOT NULL GROUP BY membership
)
SELECT * FROM fresh
UNION ALL
SELECT membership, total_accesses, processed_at
FROM membership_audit_store WHERE membership NOT IN (SELECT membership FROM fresh)

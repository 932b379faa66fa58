-- Access count per membership over every shop_access_log row.
SELECT membership, count(*) AS total_accesses FROM shop_access_log GROUP BY membership

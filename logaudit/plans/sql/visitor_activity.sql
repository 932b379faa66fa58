WITH logged AS (
  SELECT client_ip AS address, uri, true AS request, coalesce(status_code >= 400, false) AS failed, "timestamp" AS moment FROM request_log
  UNION ALL
  SELECT ip, NULL, false, false, accessed_date FROM shop_access_log
)
SELECT sha256(address) AS visitor_hash, count(*) FILTER (request) AS requests, count(DISTINCT uri) AS distinct_uris,
       count(*) FILTER (failed) AS error_count, count(*) FILTER (NOT request) AS shop_accesses, min(moment) AS first_seen, max(moment) AS last_seen
FROM logged GROUP BY address

WITH logged AS (
  SELECT client_ip AS address, uri, true AS request, coalesce(status_code >= 400, false) AS failed, false AS bought, "timestamp" AS moment FROM request_log
  UNION ALL
  SELECT ip, NULL, false, false, coalesce(sales > 0 AND NOT isnan(sales), false), accessed_date FROM shop_access_log
),
begins AS (
  SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY address ORDER BY moment) > INTERVAL 30 MINUTE, true) AS new
  FROM logged WHERE address IS NOT NULL AND moment IS NOT NULL
),
numbered AS (SELECT *, sum(new::INT) OVER (PARTITION BY address ORDER BY moment ROWS UNBOUNDED PRECEDING) AS visit FROM begins),
entries AS (
  SELECT address, visit, uri AS entry_uri FROM numbered WHERE uri IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY address, visit ORDER BY moment, encode(uri)) = 1
)
SELECT sha256(address) AS visitor_hash, min(moment) AS visit_start, max(moment) AS visit_end, count(*) FILTER (request) AS requests,
       count(*) FILTER (failed) AS error_count, count(*) FILTER (NOT request) AS shop_accesses, count(*) FILTER (bought) AS purchases,
       any_value(entry_uri) AS entry_uri
FROM numbered LEFT JOIN entries USING (address, visit) GROUP BY address, visit

WITH logged AS (
  SELECT uri, "timestamp" AS moment, client_ip, coalesce(status_code >= 400, false) AS failed
  FROM request_log WHERE uri IS NOT NULL AND "timestamp" IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (NOT failed) OVER (PARTITION BY uri ORDER BY moment, failed ROWS UNBOUNDED PRECEDING) AS good_before FROM logged
)
SELECT uri, min(moment) AS outage_start, max(moment) AS outage_end, count(*) AS error_count, count(DISTINCT client_ip) AS visitors_hit
FROM numbered WHERE failed GROUP BY uri, good_before HAVING count(DISTINCT client_ip) >= 3

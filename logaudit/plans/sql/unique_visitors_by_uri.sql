-- unique_visitors per URI over every request_log row.
SELECT uri, count(DISTINCT client_ip) AS unique_visitors FROM request_log GROUP BY uri

-- error_count per URI over every request_log row.
SELECT uri, count(*) FILTER (WHERE status_code >= 400) AS error_count FROM request_log GROUP BY uri

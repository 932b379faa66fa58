-- success_count per URI over every request_log row.
SELECT uri, count(*) FILTER (WHERE status_code = 200) AS success_count FROM request_log GROUP BY uri

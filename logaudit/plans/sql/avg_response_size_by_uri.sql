-- avg_response_size per URI over every request_log row.
SELECT uri, avg(response_size_bytes) AS avg_response_size FROM request_log GROUP BY uri

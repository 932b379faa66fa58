-- total_accesses per URI over every request_log row.
SELECT uri, count(*) AS total_accesses FROM request_log GROUP BY uri

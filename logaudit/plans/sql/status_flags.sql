-- Success (status exactly 200) and error (400 or above) flags per request row.
SELECT uri, status_code,
       coalesce(status_code = 200, false) AS is_success,
       coalesce(status_code >= 400, false) AS is_error
FROM request_log

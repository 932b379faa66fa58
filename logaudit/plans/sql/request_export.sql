-- Minimised request rows with their UTC event day.
SELECT timestamp, sha256(client_ip) AS client_ip_hash, method, uri, status_code,
       response_size_bytes, user_agent, source_file,
       CAST(timezone('UTC', timestamp) AS DATE) AS event_date
FROM request_log

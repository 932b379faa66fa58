-- Minimised e-commerce rows with their UTC event day.
SELECT accessed_date, duration_secs, network_protocol, bytes, accessed_from, age, gender,
       country, membership, sales, returned, returned_amount, sha256(ip) AS ip_hash,
       source_file, CAST(timezone('UTC', accessed_date) AS DATE) AS event_date
FROM shop_access_log

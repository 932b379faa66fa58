-- Request rows with the raw address replaced by its pseudonym.
SELECT * EXCLUDE (client_ip), sha256(client_ip) AS client_ip_hash FROM request_log

-- Request rows plus the SHA-256 pseudonym of the client address.
SELECT *, sha256(client_ip) AS client_ip_hash FROM request_log

-- E-commerce rows plus the SHA-256 pseudonym of the address.
SELECT *, sha256(ip) AS ip_hash FROM shop_access_log

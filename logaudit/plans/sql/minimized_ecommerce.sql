-- E-commerce rows without address, language or payment method, the address hash kept.
SELECT * EXCLUDE (ip, language, pay_method), sha256(ip) AS ip_hash FROM shop_access_log

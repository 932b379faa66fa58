WITH left_4 AS (SELECT membership, country, gender, age, ip FROM shop_access_log),
seen_4 AS (SELECT *, count(DISTINCT ip) OVER (PARTITION BY membership, country, gender, age) AS visitors FROM left_4),
left_3 AS (SELECT membership, country, gender, age, ip FROM seen_4 WHERE visitors < 5),
seen_3 AS (SELECT *, count(DISTINCT ip) OVER (PARTITION BY membership, country, gender) AS visitors FROM left_3),
left_2 AS (SELECT membership, country, gender, age, ip FROM seen_3 WHERE visitors < 5),
seen_2 AS (SELECT *, count(DISTINCT ip) OVER (PARTITION BY membership, country) AS visitors FROM left_2),
left_1 AS (SELECT membership, country, gender, age, ip FROM seen_2 WHERE visitors < 5),
seen_1 AS (SELECT *, count(DISTINCT ip) OVER (PARTITION BY membership) AS visitors FROM left_1),
left_0 AS (SELECT membership, country, gender, age, ip FROM seen_1 WHERE visitors < 5),
seen_0 AS (SELECT *, count(DISTINCT ip) OVER () AS visitors FROM left_0)
SELECT 4 AS detail, membership, country, gender, age, count(*) AS total_accesses, count(DISTINCT ip) AS unique_visitors FROM seen_4 WHERE visitors >= 5 GROUP BY ALL
UNION ALL
SELECT 3 AS detail, membership, country, gender, NULL AS age, count(*) AS total_accesses, count(DISTINCT ip) AS unique_visitors FROM seen_3 WHERE visitors >= 5 GROUP BY ALL
UNION ALL
SELECT 2 AS detail, membership, country, NULL AS gender, NULL AS age, count(*) AS total_accesses, count(DISTINCT ip) AS unique_visitors FROM seen_2 WHERE visitors >= 5 GROUP BY ALL
UNION ALL
SELECT 1 AS detail, membership, NULL AS country, NULL AS gender, NULL AS age, count(*) AS total_accesses, count(DISTINCT ip) AS unique_visitors FROM seen_1 WHERE visitors >= 5 GROUP BY ALL
UNION ALL
SELECT 0 AS detail, NULL AS membership, NULL AS country, NULL AS gender, NULL AS age, count(*) AS total_accesses, count(DISTINCT ip) AS unique_visitors FROM seen_0 WHERE visitors >= 5 GROUP BY ALL HAVING count(*) > 0

WITH judged AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
         list_filter(string_split_regex(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
  FROM documents
),
failing AS (
  SELECT j.part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
         map {
           'A': len(words) < 50,
           'B': 100 * len(list_distinct(words)) < 65 * len(words),
           'C': 100 * length(regexp_replace(body, '[^A-Z]', '', 'g')) > 5 * length(body),
           'D': regexp_matches(body, '[#$%&*|]'),
           'E': coalesce(j.doc_id > min(j.doc_id) OVER (PARTITION BY body), false)
         } AS fails
  FROM judged j LEFT JOIN labels l USING (doc_id)
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
  SELECT [a.x, b.x, c.x, d.x, e.x] AS seq
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
),
cells AS (SELECT part, fails, good, toxic, count(*) AS n FROM failing GROUP BY ALL),
steps AS (
  SELECT part, array_to_string(seq, '') AS filter_order, step, n, good, toxic, seq[step] AS x, fails[seq[step]] AS hit,
         len(list_filter(seq[1:step - 1], lambda f: fails[f])) > 0 AS gone,
         len(list_filter(seq, lambda f: fails[f])) = 1 AS alone
  FROM cells, orders, (SELECT unnest([1, 2, 3, 4, 5])::INT AS step)
),
merged AS (
  SELECT part, filter_order, step, any_value(x) AS x,
         sum(CASE WHEN NOT gone AND NOT hit THEN n ELSE 0 END)::BIGINT AS kept,
         sum(CASE WHEN NOT gone AND hit THEN n ELSE 0 END)::BIGINT AS removed,
         sum(CASE WHEN gone AND hit THEN n ELSE 0 END)::BIGINT AS redundant,
         sum(CASE WHEN hit AND alone THEN n ELSE 0 END)::BIGINT AS unique_fails,
         sum(CASE WHEN NOT gone AND hit AND good THEN n ELSE 0 END)::BIGINT AS good_lost,
         sum(CASE WHEN NOT gone AND hit AND toxic THEN n ELSE 0 END)::BIGINT AS toxic_lost
  FROM steps GROUP BY part, filter_order, step
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, x))::BIGINT AS shapley
FROM merged

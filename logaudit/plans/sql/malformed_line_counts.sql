-- Per landing object: data lines, and those whose fields break the log type's schema.
WITH data AS (
  SELECT source_file, line_no, log_type, line,
         regexp_replace(line, '\r$', '') AS text
  FROM landing_lines
  WHERE line_no > 1 AND regexp_replace(line, '\r$', '') <> ''
), fields AS (
  SELECT *, regexp_extract_all(text, '(?:^|,)((?:[^,"]|"(?:[^"]|"")*(?:"|$))*)', 1) AS raw
  FROM data
), typed AS (
  SELECT *,
         list_transform(raw, lambda f: CASE
             WHEN length(f) >= 2 AND f LIKE '"%"' AND NOT regexp_matches(substr(f, 2, length(f) - 2), '(^|[^"])"("")*($|[^"])')
               THEN replace(substr(f, 2, length(f) - 2), '""', '"')
             ELSE replace(replace(replace(f, '""', chr(1)), '"', ''), chr(1), '"') END) AS vals,
         CASE log_type
           WHEN 'requests' THEN ['ts', 's', 's', 's', 'i', 'i', 's']
           ELSE ['ts', 'i', 's', 's', 'i', 's', 'i', 's', 's', 's', 's', 'd', 's', 'd', 's'] END AS kinds
  FROM fields
), checked AS (
  SELECT *,
         len(vals) <> len(kinds)
         OR list_bool_or(list_transform(list_zip(vals[1:len(kinds)], kinds[1:len(vals)]), lambda p:
              p[1] <> '' AND CASE p[2]
                WHEN 's' THEN false
                WHEN 'i' THEN NOT (regexp_matches(p[1], '^[+-]?[0-9]+$')
                                   AND TRY_CAST(p[1] AS HUGEINT) BETWEEN -2147483648 AND 2147483647)
                WHEN 'd' THEN NOT regexp_matches(p[1], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                ELSE NOT (regexp_matches(p[1], '^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$')
                          AND TRY_CAST(p[1] AS TIMESTAMPTZ) IS NOT NULL)
              END)) AS malformed
  FROM typed
)
SELECT o.source_file, o.log_type,
       count(c.line_no) AS data_lines,
       count(*) FILTER (WHERE c.malformed) AS malformed_lines
FROM (SELECT DISTINCT source_file, log_type FROM landing_lines) o
LEFT JOIN checked c ON c.source_file = o.source_file AND c.log_type = o.log_type
GROUP BY o.source_file, o.log_type

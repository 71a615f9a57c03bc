WITH lines AS (
  SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
  FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
pairs AS (
  SELECT doc_id, list(number) OVER two AS numbers, list(bare) OVER two AS texts
  FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare FROM lines) WHERE bare <> ''
  WINDOW two AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 1 FOLLOWING)),
runs AS (
  SELECT doc_id, numbers[1] AS first, numbers[size] AS last, texts[:size] AS run
  FROM (SELECT *, generate_subscripts(texts, 1) AS size FROM pairs)),
later AS (
  SELECT * FROM runs
  QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first) > 1
    AND (len(run) = 2 OR len(regexp_extract_all(array_to_string(run, ' '), '[^ \t\r]+')) >= 50
      OR count(*) OVER (PARTITION BY run) >= 10)),
removed AS (SELECT DISTINCT doc_id, unnest(generate_series(first, last)) AS number, true AS is_removed FROM later)
SELECT doc_id,
  CASE WHEN count(line) > 0
    THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_removed IS NULL), '') END AS text,
  count(is_removed) AS n_removed_lines
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id

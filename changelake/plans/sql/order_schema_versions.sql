-- Every structure of the full documents, numbered by first appearance.
WITH lines AS (
  SELECT doc, json_extract(doc, '$.fullDocument') AS document,
         TRY_CAST(json_extract_string(doc, '$.clusterTime."$timestamp".t') AS BIGINT) AS t
  FROM change_docs
  WHERE CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.fullDocument') = 'OBJECT' ELSE false END
),
typed AS (
  SELECT t, list_sort(list_transform(json_keys(document), lambda k: k || ' ' || CASE json_type(document, '$."' || k || '"')
           WHEN 'VARCHAR' THEN 'text' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array'
           WHEN 'OBJECT' THEN CASE WHEN len(json_keys(document, '$."' || k || '"')) = 1 AND json_keys(document, '$."' || k || '"')[1][1] = '$'
                                   THEN json_keys(document, '$."' || k || '"')[1] ELSE 'object' END
           ELSE 'number' END)) AS fields
  FROM lines
),
found AS (
  SELECT fields, count(*) AS documents, to_timestamp(min(t)) AS first_seen, to_timestamp(max(t)) AS last_seen FROM typed GROUP BY fields
)
SELECT row_number() OVER (ORDER BY first_seen NULLS LAST, fields) AS version, fields, documents, first_seen, last_seen FROM found

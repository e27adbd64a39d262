-- Changes per raw operation type (each token once), with null-document counts.
WITH lines AS (
  SELECT doc, CASE WHEN doc IS NOT NULL AND json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END AS is_obj
  FROM change_docs
),
typed AS (
  SELECT doc, NOT is_obj AS malformed,
         CASE WHEN is_obj THEN json_extract_string(doc, '$._id._data') END AS token,
         CASE WHEN is_obj THEN json_extract_string(doc, '$.operationType') END AS operation_type,
         CASE WHEN NOT is_obj THEN NULL
              WHEN json_type(doc, '$.documentKey._id') = 'OBJECT'
                THEN coalesce(json_extract_string(doc, '$.documentKey._id."$oid"'),
                              json_extract_string(doc, '$.documentKey._id."$numberDecimal"'),
                              json_extract_string(doc, '$.documentKey._id."$numberLong"'),
                              json_extract_string(doc, '$.documentKey._id."$numberInt"'),
                              json_extract_string(doc, '$.documentKey._id."$numberDouble"'),
                              json_extract_string(doc, '$.documentKey._id'))
              ELSE json_extract_string(doc, '$.documentKey._id') END AS document_id,
         CASE WHEN is_obj THEN TRY_CAST(json_extract_string(doc, '$.clusterTime."$timestamp".t') AS BIGINT) END AS cluster_t,
         CASE WHEN is_obj THEN TRY_CAST(json_extract_string(doc, '$.clusterTime."$timestamp".i') AS BIGINT) END AS cluster_i,
         CASE WHEN NOT is_obj THEN NULL
              WHEN json_type(doc, '$.fullDocument') IS NULL THEN 'absent'
              WHEN json_type(doc, '$.fullDocument') = 'OBJECT' THEN 'object'
              ELSE 'null' END AS document_state
  FROM lines
)
SELECT operation_type, CAST(COUNT(*) AS BIGINT) AS changes,
       CAST(COUNT(*) FILTER (WHERE document_state = 'null') AS BIGINT) AS null_documents
FROM (SELECT operation_type, document_state
      FROM (SELECT *, row_number() OVER (PARTITION BY token) AS rn FROM typed WHERE NOT malformed AND token IS NOT NULL)
      WHERE rn = 1
      UNION ALL
      SELECT operation_type, document_state FROM typed WHERE NOT malformed AND token IS NULL)
GROUP BY operation_type

-- The documents that the collection held at 2026-03-16 00:00 UTC, without their whole text.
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
),
last AS (
  SELECT *, row_number() OVER (PARTITION BY document_id ORDER BY cluster_t DESC, cluster_i DESC, token DESC NULLS LAST, doc DESC) AS rn
  FROM typed
  WHERE NOT malformed AND document_id IS NOT NULL AND cluster_i IS NOT NULL AND cluster_t < epoch(TIMESTAMPTZ '2026-03-16 00:00:00+00')
    AND (operation_type = 'delete' OR document_state = 'object')
)
SELECT document_id, cluster_t, cluster_i,
       json_extract_string(doc, '$.fullDocument.order_id') AS order_id, json_extract_string(doc, '$.fullDocument.user_id') AS user_id,
       json_extract_string(doc, '$.fullDocument.status') AS status, json_extract_string(doc, '$.fullDocument.currency') AS currency
FROM last WHERE rn = 1 AND operation_type IS DISTINCT FROM 'delete'

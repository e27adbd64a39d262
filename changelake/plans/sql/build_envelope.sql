-- Change id, op, order id and event-time text of every well-formed line.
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
envelopes AS (
  SELECT *,
         CASE WHEN token IS NOT NULL THEN '{''_data'': ''' || token || '''}' ELSE 'None' END AS change_id,
         CASE operation_type WHEN 'insert' THEN 'I' WHEN 'update' THEN 'U' WHEN 'replace' THEN 'R'
                             WHEN 'delete' THEN 'D' ELSE 'U' END AS op,
         coalesce(document_id, 'None') AS order_id,
         CASE WHEN cluster_t IS NOT NULL AND cluster_i IS NOT NULL
              THEN 'Timestamp(' || cluster_t || ', ' || cluster_i || ')' ELSE 'None' END AS evt_ts,
         CASE WHEN document_state = 'null' THEN NULL
              WHEN document_state = 'absent' OR json_type(doc, '$.fullDocument.order_id') IS NULL THEN ''
              WHEN json_type(doc, '$.fullDocument.order_id') = 'NULL' THEN 'None'
              WHEN json_type(doc, '$.fullDocument.order_id') = 'OBJECT' THEN coalesce(json_extract_string(doc, '$.fullDocument.order_id."$oid"'), json_extract_string(doc, '$.fullDocument.order_id."$numberDecimal"'), json_extract_string(doc, '$.fullDocument.order_id."$numberLong"'), json_extract_string(doc, '$.fullDocument.order_id."$numberInt"'), json_extract_string(doc, '$.fullDocument.order_id."$numberDouble"'), json_extract_string(doc, '$.fullDocument.order_id'))
              ELSE json_extract_string(doc, '$.fullDocument.order_id') END AS p_order_id,
         CASE WHEN document_state = 'null' THEN NULL
              WHEN document_state = 'absent' OR json_type(doc, '$.fullDocument.user_id') IS NULL THEN ''
              WHEN json_type(doc, '$.fullDocument.user_id') = 'NULL' THEN 'None'
              WHEN json_type(doc, '$.fullDocument.user_id') = 'OBJECT' THEN coalesce(json_extract_string(doc, '$.fullDocument.user_id."$oid"'), json_extract_string(doc, '$.fullDocument.user_id."$numberDecimal"'), json_extract_string(doc, '$.fullDocument.user_id."$numberLong"'), json_extract_string(doc, '$.fullDocument.user_id."$numberInt"'), json_extract_string(doc, '$.fullDocument.user_id."$numberDouble"'), json_extract_string(doc, '$.fullDocument.user_id'))
              ELSE json_extract_string(doc, '$.fullDocument.user_id') END AS p_user_id,
         CASE WHEN document_state = 'null' THEN NULL
              WHEN document_state = 'absent' OR json_type(doc, '$.fullDocument.status') IS NULL THEN ''
              WHEN json_type(doc, '$.fullDocument.status') = 'NULL' THEN 'None'
              WHEN json_type(doc, '$.fullDocument.status') = 'OBJECT' THEN coalesce(json_extract_string(doc, '$.fullDocument.status."$oid"'), json_extract_string(doc, '$.fullDocument.status."$numberDecimal"'), json_extract_string(doc, '$.fullDocument.status."$numberLong"'), json_extract_string(doc, '$.fullDocument.status."$numberInt"'), json_extract_string(doc, '$.fullDocument.status."$numberDouble"'), json_extract_string(doc, '$.fullDocument.status'))
              ELSE json_extract_string(doc, '$.fullDocument.status') END AS p_status,
         CASE WHEN document_state = 'null' THEN NULL
              WHEN document_state = 'absent' OR json_type(doc, '$.fullDocument.amount') IS NULL THEN '0'
              WHEN json_type(doc, '$.fullDocument.amount') = 'NULL' THEN 'None'
              WHEN json_type(doc, '$.fullDocument.amount') = 'OBJECT' THEN coalesce(json_extract_string(doc, '$.fullDocument.amount."$oid"'), json_extract_string(doc, '$.fullDocument.amount."$numberDecimal"'), json_extract_string(doc, '$.fullDocument.amount."$numberLong"'), json_extract_string(doc, '$.fullDocument.amount."$numberInt"'), json_extract_string(doc, '$.fullDocument.amount."$numberDouble"'), json_extract_string(doc, '$.fullDocument.amount'))
              ELSE json_extract_string(doc, '$.fullDocument.amount') END AS p_amount,
         CASE WHEN document_state = 'null' THEN NULL
              WHEN document_state = 'absent' OR json_type(doc, '$.fullDocument.currency') IS NULL THEN 'USD'
              WHEN json_type(doc, '$.fullDocument.currency') = 'NULL' THEN 'None'
              WHEN json_type(doc, '$.fullDocument.currency') = 'OBJECT' THEN coalesce(json_extract_string(doc, '$.fullDocument.currency."$oid"'), json_extract_string(doc, '$.fullDocument.currency."$numberDecimal"'), json_extract_string(doc, '$.fullDocument.currency."$numberLong"'), json_extract_string(doc, '$.fullDocument.currency."$numberInt"'), json_extract_string(doc, '$.fullDocument.currency."$numberDouble"'), json_extract_string(doc, '$.fullDocument.currency'))
              ELSE json_extract_string(doc, '$.fullDocument.currency') END AS p_currency
  FROM typed WHERE NOT malformed
)
SELECT change_id, op, order_id, evt_ts FROM envelopes

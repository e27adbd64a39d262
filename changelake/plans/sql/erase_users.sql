-- Topic records and warehouse rows that stay once the user named by the most records is erased.
WITH rec AS (SELECT DISTINCT * FROM topic_records),
txt AS (SELECT *, try(decode(value)) AS value_text FROM rec),
obj AS (
  SELECT *, CASE WHEN value_text IS NOT NULL AND json_valid(value_text) THEN json_type(value_text) = 'OBJECT'
                 ELSE false END AS is_obj
  FROM txt
),
env AS (
  SELECT *,
         CASE WHEN is_obj THEN json_extract_string(value_text, '$.change_id') END AS change_id,
         CASE WHEN is_obj THEN json_extract_string(value_text, '$.op') END AS op,
         CASE WHEN is_obj THEN json_extract_string(value_text, '$.order_id') END AS order_id,
         CASE WHEN is_obj THEN json_extract_string(value_text, '$.evt_ts') END AS evt_ts,
         CASE WHEN is_obj AND json_type(value_text, '$.payload') = 'OBJECT'
              THEN json_extract(value_text, '$.payload') END AS payload
  FROM obj
),
judged AS (
  SELECT *,
         CASE WHEN NOT is_obj THEN 'malformed_json'
              WHEN change_id IS NULL THEN 'missing_change_id'
              WHEN order_id IS NULL THEN 'missing_order_id'
              WHEN op IS NULL THEN 'missing_op'
              WHEN op NOT IN ('I', 'U', 'R', 'D') THEN 'invalid_op' END AS reason
  FROM env
),
valid AS (SELECT * FROM judged WHERE reason IS NULL),
named AS (SELECT order_id, json_extract_string(payload, '$.user_id') AS user_id FROM valid),
erased AS (
  SELECT user_id FROM named WHERE user_id NOT IN ('', 'None') GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1
),
their_orders AS (
  SELECT DISTINCT order_id FROM named WHERE user_id IN (SELECT user_id FROM erased) AND order_id NOT IN ('', 'None')
),
-- Blobs are searched by their hexadecimal text, at whole bytes.
mentions AS (
  SELECT "partition", "offset" FROM rec, erased
  WHERE regexp_matches(hex(value), '^(..)*' || hex(encode(user_id)))
)
SELECT 'topic' AS store, "partition", "offset", NULL AS change_id FROM judged
WHERE coalesce(try(decode(key)) NOT IN (SELECT order_id FROM their_orders), true)
  AND coalesce(order_id NOT IN (SELECT order_id FROM their_orders), true)
  AND ("partition", "offset") NOT IN (SELECT ("partition", "offset") FROM mentions)
UNION ALL
SELECT 'warehouse', NULL, NULL, change_id FROM analytics_rows WHERE order_id NOT IN (SELECT order_id FROM their_orders)

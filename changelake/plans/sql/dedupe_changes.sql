-- The first delivery of every valid change id.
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
valid AS (SELECT * FROM judged WHERE reason IS NULL)
SELECT change_id, "partition", "offset", op, order_id, evt_ts
FROM (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY "timestamp", "partition", "offset") AS rn FROM valid)
WHERE rn = 1

-- Per day of creation: orders created, completed later, and exact percentiles of the hours between.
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
delivered AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY "timestamp", "partition", "offset") AS rn FROM valid) WHERE rn = 1
),
positions AS (
  SELECT *,
         CASE WHEN regexp_matches(evt_ts, '^Timestamp\(\d{1,10}, \d{1,10}\)$')
                THEN to_timestamp(CAST(regexp_extract(evt_ts, '^Timestamp\((\d{1,10}), (\d{1,10})\)$', 1) AS BIGINT))
              WHEN regexp_matches(evt_ts, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?|\s?UTC)?$')
                THEN TRY_CAST(CASE WHEN regexp_matches(evt_ts, '(Z|[+-]\d{2}(:?\d{2})?|\s?UTC)$') THEN evt_ts
                                   ELSE evt_ts || '+00:00' END AS TIMESTAMPTZ)
         END AS event_time,
         CASE WHEN regexp_matches(evt_ts, '^Timestamp\(\d{1,10}, \d{1,10}\)$')
                THEN CAST(regexp_extract(evt_ts, '^Timestamp\((\d{1,10}), (\d{1,10})\)$', 2) AS BIGINT)
              ELSE 0 END AS raw_seq
  FROM delivered
),
w AS (
  SELECT * EXCLUDE (raw_seq), CASE WHEN event_time IS NOT NULL THEN raw_seq END AS seq FROM positions
),
changes AS (
  SELECT order_id, event_time, seq, upper(trim(json_extract_string(payload, '$.status'), ' ')) AS status FROM w WHERE event_time IS NOT NULL
),
created AS (
  SELECT order_id, min(struct_pack(t := event_time, s := seq)) AS p FROM changes WHERE status = 'CREATED' GROUP BY order_id
),
done AS (
  SELECT c.order_id, min(struct_pack(t := event_time, s := seq)) AS p
  FROM changes c JOIN created USING (order_id)
  WHERE status = 'COMPLETED' AND struct_pack(t := event_time, s := seq) > created.p GROUP BY c.order_id
),
orders AS (
  SELECT CAST(created.p.t AS DATE) AS day, epoch(done.p.t - created.p.t) / 3600 AS hours FROM created LEFT JOIN done USING (order_id)
)
SELECT day, count(*) AS created, count(hours) AS completed, quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.95) AS p95_hours
FROM orders GROUP BY day

-- Exact distribution of event-to-topic latency over positioned valid records.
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
pos0 AS (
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
  FROM valid
),
positioned AS (
  SELECT * EXCLUDE (raw_seq), raw_seq AS seq FROM pos0 WHERE event_time IS NOT NULL
)
SELECT CAST(COUNT(lat) AS BIGINT) AS records, quantile_cont(lat, 0.5) AS p50, quantile_cont(lat, 0.95) AS p95,
       quantile_cont(lat, 0.99) AS p99, max(lat) AS max_sec
FROM (SELECT (epoch_us("timestamp") - epoch_us(event_time)) / 1e6 AS lat FROM positioned)

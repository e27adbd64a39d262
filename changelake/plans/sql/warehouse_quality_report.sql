-- How many warehouse rows fail each expectation.
WITH positions AS (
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
  FROM analytics_rows
),
w AS (
  SELECT * EXCLUDE (raw_seq), CASE WHEN event_time IS NOT NULL THEN raw_seq END AS seq FROM positions
),
ordered AS (
  SELECT change_id, op, lag(op) OVER (PARTITION BY order_id ORDER BY event_time, seq, change_id) AS before
  FROM w WHERE event_time IS NOT NULL AND order_id NOT IN ('', 'None')
),
failures AS (
  SELECT 'op' AS check_name, count(*) FILTER (op NOT IN ('I', 'U', 'R', 'D')) AS failed FROM w
  UNION ALL SELECT 'order_id', count(*) FILTER (order_id IN ('', 'None')) FROM w
  UNION ALL SELECT 'amount', count(*) FILTER (amount IS NULL OR NOT isfinite(amount)) FROM w
  UNION ALL SELECT 'event_time', count(*) FILTER (event_time IS NULL) FROM w
  UNION ALL SELECT 'time_order', count(*) FILTER (event_time > processed_at OR processed_at > loaded_at) FROM w
  UNION ALL SELECT 'history', count(*) FILTER ((before IS NULL OR before = 'D') <> (op = 'I')) FROM ordered
)
SELECT check_name, (SELECT count(*) FROM analytics_rows) AS rows, failed,
       failed / (SELECT nullif(count(*), 0) FROM analytics_rows) AS failed_rate,
       failed / (SELECT nullif(count(*), 0) FROM analytics_rows) < 0.001 AS within_target
FROM failures

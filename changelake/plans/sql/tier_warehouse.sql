-- Every warehouse row with its order's storage tier at the greatest event time.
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
rests AS (
  SELECT order_id, (SELECT max(event_time) FROM w) - max(event_time) AS rest FROM w GROUP BY order_id
)
SELECT change_id, op, order_id, amount, is_high_value, evt_ts, processed_at, loaded_at,
       CASE WHEN rest >= INTERVAL 21 DAY THEN 'cold' WHEN rest >= INTERVAL 7 DAY THEN 'warm' ELSE 'hot' END AS tier
FROM w JOIN rests USING (order_id)

-- Every row at its order's greatest event position, ties and deletes kept.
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
latest AS (
  SELECT order_id, max(event_time) AS event_time FROM w WHERE event_time IS NOT NULL GROUP BY order_id
),
latest_seq AS (
  SELECT w.order_id, latest.event_time, max(w.seq) AS seq
  FROM w JOIN latest ON w.order_id = latest.order_id AND w.event_time = latest.event_time
  GROUP BY w.order_id, latest.event_time
)
SELECT w.order_id, w.change_id, w.op, w.amount, w.processed_at
FROM w JOIN latest_seq l ON w.order_id = l.order_id AND w.event_time = l.event_time AND w.seq = l.seq

-- Changes, distinct orders, deletes, high-value changes and amount per UTC day of event time.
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
)
SELECT make_timestamptz(CAST(floor(epoch_us(event_time) / 86400000000) AS BIGINT) * 86400000000) AS day_start,
       CAST(COUNT(*) AS BIGINT) AS changes, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(COUNT(*) FILTER (WHERE op = 'D') AS BIGINT) AS deletes,
       CAST(COUNT(*) FILTER (WHERE is_high_value) AS BIGINT) AS high_value,
       COALESCE(SUM(amount), 0.0) AS total_amount
FROM w WHERE event_time IS NOT NULL
GROUP BY 1

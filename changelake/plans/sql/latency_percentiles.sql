-- Exact p50/p95/p99 of event-to-processed and event-to-loaded seconds, interpolated.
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
lat AS (
  SELECT 'processed' AS measure, (epoch_us(processed_at) - epoch_us(event_time)) / 1e6 AS latency FROM w WHERE event_time IS NOT NULL
  UNION ALL
  SELECT 'loaded' AS measure, (epoch_us(loaded_at) - epoch_us(event_time)) / 1e6 AS latency FROM w WHERE event_time IS NOT NULL
),
m AS (SELECT 'processed' AS measure UNION ALL SELECT 'loaded')
SELECT m.measure, CAST(COUNT(lat.latency) AS BIGINT) AS rows,
       quantile_cont(lat.latency, 0.5) AS p50, quantile_cont(lat.latency, 0.95) AS p95,
       quantile_cont(lat.latency, 0.99) AS p99
FROM m LEFT JOIN lat ON m.measure = lat.measure
GROUP BY m.measure

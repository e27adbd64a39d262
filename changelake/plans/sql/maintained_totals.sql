-- The warehouse's figures right after each committed batch, from a full count of the table at that moment.
WITH committed AS (
  SELECT e.*, c.batch_id FROM stage_events e JOIN stage_commits c ON e.stage_file = c.stage_file
),
versions AS (
  SELECT change_id, op, order_id, amount, CAST(-1 AS BIGINT) AS batch_id FROM analytics_rows
  UNION ALL
  SELECT change_id, op, order_id, amount, batch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY change_id, batch_id
                                 ORDER BY processed_at DESC,
                                          CASE WHEN amount IS NULL THEN 0 WHEN isnan(amount) THEN 2 ELSE 1 END DESC,
                                          amount DESC NULLS LAST, evt_ts DESC NULLS LAST,
                                          op DESC, order_id DESC, is_high_value DESC) AS rn
    FROM committed)
  WHERE rn = 1
),
spans AS (
  SELECT *, lead(batch_id) OVER (PARTITION BY change_id ORDER BY batch_id) AS until,
         row_number() OVER (PARTITION BY change_id ORDER BY batch_id) AS version
  FROM versions
)
SELECT b.batch_id,
       count(*) FILTER (s.batch_id = b.batch_id AND s.version = 1) AS inserted,
       count(*) FILTER (s.batch_id = b.batch_id AND s.version > 1) AS replaced,
       count(*) AS total_events,
       count(*) FILTER (op = 'I') AS inserts, count(*) FILTER (op = 'U') AS updates,
       count(*) FILTER (op = 'R') AS replaces, count(*) FILTER (op = 'D') AS deletes,
       count(DISTINCT order_id) AS unique_orders,
       coalesce(sum(CASE WHEN isfinite(amount) THEN CAST(amount AS DECIMAL(38, 9)) END), 0)::DOUBLE AS finite_amount,
       count(*) FILTER (amount IS NULL OR NOT isfinite(amount)) AS unpriced_events
FROM (SELECT DISTINCT batch_id FROM stage_commits) b
JOIN spans s ON s.batch_id <= b.batch_id AND (s.until IS NULL OR s.until > b.batch_id)
GROUP BY b.batch_id

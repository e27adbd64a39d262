-- The warehouse after every committed batch, with the batch whose row stands; load times only of rows that none touched.
WITH committed AS (
  SELECT e.*, c.batch_id FROM stage_events e JOIN stage_commits c ON e.stage_file = c.stage_file
),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY change_id
                                 ORDER BY batch_id DESC, processed_at DESC,
                                          CASE WHEN amount IS NULL THEN 0 WHEN isnan(amount) THEN 2 ELSE 1 END DESC,
                                          amount DESC NULLS LAST, evt_ts DESC NULLS LAST,
                                          op DESC, order_id DESC, is_high_value DESC) AS rn
    FROM committed)
  WHERE rn = 1
)
SELECT change_id, op, order_id, amount, is_high_value, evt_ts, processed_at, loaded_at, CAST(NULL AS BIGINT) AS loaded_batch
FROM analytics_rows WHERE change_id NOT IN (SELECT change_id FROM winners)
UNION ALL
SELECT change_id, op, order_id, amount, is_high_value, evt_ts, processed_at, NULL AS loaded_at, batch_id AS loaded_batch
FROM winners

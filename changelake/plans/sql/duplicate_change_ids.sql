-- Change ids held more than once by committed stage files, and whether copies disagree.
WITH committed AS (
  SELECT e.*, c.batch_id FROM stage_events e JOIN stage_commits c ON e.stage_file = c.stage_file
)
SELECT change_id, CAST(COUNT(*) AS BIGINT) AS copies, CAST(COUNT(DISTINCT batch_id) AS BIGINT) AS batches,
       COUNT(DISTINCT (op, order_id, CASE WHEN isnan(amount) THEN 'NaN' ELSE CAST(amount AS VARCHAR) END, evt_ts)) > 1
         AS conflicting
FROM committed GROUP BY change_id HAVING COUNT(*) >= 2

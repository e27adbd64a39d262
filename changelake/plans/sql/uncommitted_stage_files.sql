-- Stage files the commit log does not list, with size, time span and known change ids.
WITH committed AS (
  SELECT e.*, c.batch_id FROM stage_events e JOIN stage_commits c ON e.stage_file = c.stage_file
)
SELECT s.stage_file, CAST(COUNT(*) AS BIGINT) AS rows, min(s.processed_at) AS first_processed,
       max(s.processed_at) AS last_processed,
       CAST(COUNT(DISTINCT CASE WHEN s.change_id IN (SELECT change_id FROM committed) THEN s.change_id END) AS BIGINT)
         AS known_elsewhere
FROM stage_events s
WHERE s.stage_file NOT IN (SELECT stage_file FROM stage_commits)
GROUP BY s.stage_file

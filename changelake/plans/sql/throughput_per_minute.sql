-- Records per UTC minute of topic time and per second.
SELECT make_timestamptz(epoch_us("timestamp") - epoch_us("timestamp") % 60000000) AS minute_start,
       CAST(COUNT(*) AS BIGINT) AS records, COUNT(*) / 60.0 AS per_second
FROM (SELECT DISTINCT * FROM topic_records) GROUP BY 1

-- Every record once, with the reader's seven columns.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType FROM topic_records

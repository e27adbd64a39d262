-- Key and value of every record as UTF-8 text (NULL when not valid UTF-8).
SELECT "partition", "offset", try(decode(key)) AS key_text, try(decode(value)) AS value_text
FROM (SELECT DISTINCT * FROM topic_records)

-- Events per operation code, ordered by code.
SELECT op, COUNT(*) AS count
FROM analytics_rows
GROUP BY op
ORDER BY op

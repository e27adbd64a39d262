-- Report 1 as ad-hoc SQL over the warehouse: events per operation code.
SELECT op, COUNT(*) AS count
FROM analytics_rows
GROUP BY op
ORDER BY op

-- Number of events of the busiest order.
WITH busiest AS (
  SELECT order_id FROM analytics_rows GROUP BY order_id ORDER BY COUNT(*) DESC, order_id LIMIT 1
)
SELECT b.order_id, CAST(COUNT(a.change_id) AS BIGINT) AS event_count
FROM busiest b LEFT JOIN analytics_rows a ON a.order_id = b.order_id
GROUP BY b.order_id

-- Event count, exact distinct orders and the NULL-safe amount sum.
SELECT CAST(COUNT(*) AS BIGINT) AS total_events, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS unique_orders,
       COALESCE(SUM(amount), 0.0) AS total_amount
FROM analytics_rows

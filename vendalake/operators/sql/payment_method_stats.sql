-- Transactions and revenue per platform and payment method.
WITH span AS (
  SELECT CAST(min(created_at) AS DATE) AS first_day, CAST(max(created_at) AS DATE) AS last_day FROM sales_events
), scoped AS (
  SELECT e.* FROM sales_events e, span
  WHERE e.created_at >= CAST(span.first_day AS TIMESTAMP)
)
SELECT platform, payment_method, count(*) AS transactions,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount
FROM scoped WHERE payment_method IS NOT NULL AND payment_method <> ''
GROUP BY platform, payment_method ORDER BY total_revenue DESC, platform, payment_method

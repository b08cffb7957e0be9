-- The newest 1000 rows, eight columns.
WITH span AS (
  SELECT CAST(min(created_at) AS DATE) AS first_day, CAST(max(created_at) AS DATE) AS last_day FROM sales_events
), scoped AS (
  SELECT e.* FROM sales_events e, span
  WHERE e.created_at >= CAST(span.first_day AS TIMESTAMP)
)
SELECT platform, event_type, customer_email, customer_name, product_name, amount, status, created_at
FROM scoped ORDER BY created_at DESC, id DESC LIMIT 1000

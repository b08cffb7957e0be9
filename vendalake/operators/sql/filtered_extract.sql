-- Exportable columns of every row in the window, newest first.
WITH span AS (
  SELECT CAST(min(created_at) AS DATE) AS first_day, CAST(max(created_at) AS DATE) AS last_day FROM sales_events
), scoped AS (
  SELECT e.* FROM sales_events e, span
  WHERE e.created_at >= CAST(span.first_day AS TIMESTAMP)
)
SELECT id, platform, event_type, webhook_id, transaction_id, customer_email, customer_name, customer_document,
       product_name, product_id, amount, currency, payment_method, status, created_at, commission_amount,
       affiliate_email, utm_source, utm_medium, sales_link, attendant_name, attendant_email
FROM scoped ORDER BY created_at DESC, id DESC

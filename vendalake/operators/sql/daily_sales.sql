-- Sales value per day with sales.
WITH span AS (
  SELECT CAST(min(created_at) AS DATE) AS first_day, CAST(max(created_at) AS DATE) AS last_day FROM sales_events
), scoped AS (
  SELECT e.*, CASE
    WHEN (platform = 'kirvano' AND event_type IN ('SALE_APPROVED', 'SUBSCRIPTION_RENEWED'))
      OR (platform = 'hubla' AND event_type = 'NewSale')
      OR (platform = 'cakto' AND event_type IN ('purchase_approved', 'subscription_renewed'))
      OR (platform = 'braip' AND event_type = 'SALE_COMPLETE') THEN 'sale'
    WHEN (platform = 'kirvano' AND event_type = 'ABANDONED_CART')
      OR (platform = 'hubla' AND event_type = 'CanceledSale')
      OR (platform = 'cakto' AND event_type = 'checkout_abandonment') THEN 'abandon'
    WHEN (platform = 'kirvano' AND event_type = 'SALE_REFUNDED')
      OR (platform = 'hubla' AND event_type = 'refund_request.accepted')
      OR (platform = 'cakto' AND event_type IN ('refund', 'chargeback'))
      OR (platform = 'braip' AND event_type IN ('REFUND', 'CHARGEBACK')) THEN 'refund'
    ELSE 'other' END AS cls
  FROM sales_events e, span
  WHERE e.created_at >= CAST(span.first_day AS TIMESTAMP)
    AND e.created_at < CAST(span.last_day + INTERVAL 1 DAY AS TIMESTAMP)
)
SELECT CAST(created_at AS DATE) AS date, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS daily_profit
FROM scoped WHERE cls = 'sale'
GROUP BY 1 ORDER BY 1

-- Headline figures per day and platform over the whole table.
WITH classed AS (SELECT e.*, CASE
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
    ELSE 'other' END AS cls FROM sales_events e)
SELECT CAST(created_at AS DATE) AS date, platform,
  CAST(coalesce(sum(amount) FILTER (WHERE cls = 'sale'), 0) AS DECIMAL(20,2)) AS sales_value,
  CAST(coalesce(sum(amount) FILTER (WHERE cls = 'abandon'), 0) AS DECIMAL(20,2)) AS abandoned_value,
  CAST(coalesce(sum(amount) FILTER (WHERE cls = 'refund'), 0) AS DECIMAL(20,2)) AS refunds_value,
  count(*) FILTER (WHERE cls = 'sale') AS total_sales
FROM classed GROUP BY 1, 2

-- Dashboard class of every stored event.
SELECT id, platform, event_type, CASE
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
    ELSE 'other' END AS event_class
FROM sales_events

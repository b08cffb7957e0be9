-- Latest state, sold and refunded value of every platform transaction; copies of a notification count once.
WITH notification AS (
  SELECT platform, event_type, transaction_id, amount, status,
         min(created_at) AS created_at, arg_min(id, (created_at, id)) AS id
  FROM sales_events
  WHERE transaction_id <> ''
  GROUP BY platform, event_type, webhook_id, transaction_id, customer_email, product_name, amount, status
), newest AS (
  SELECT *, row_number() OVER (PARTITION BY platform, transaction_id ORDER BY created_at DESC, id DESC) AS age
  FROM notification
)
SELECT platform, transaction_id, count(*) AS notifications, min(created_at) AS first_event, max(created_at) AS latest_event,
       max(event_type) FILTER (age = 1) AS latest_event_type, max(status) FILTER (age = 1) AS latest_status,
       CAST(coalesce(sum(amount) FILTER (
         (platform = 'kirvano' AND event_type IN ('SALE_APPROVED', 'SUBSCRIPTION_RENEWED')) OR (platform = 'hubla' AND event_type = 'NewSale')
         OR (platform = 'cakto' AND event_type IN ('purchase_approved', 'subscription_renewed')) OR (platform = 'braip' AND event_type = 'SALE_COMPLETE')
       ), 0) AS DECIMAL(20,2)) AS sales_value,
       CAST(coalesce(sum(abs(amount)) FILTER (
         (platform = 'kirvano' AND event_type = 'SALE_REFUNDED') OR (platform = 'hubla' AND event_type = 'refund_request.accepted')
         OR (platform = 'cakto' AND event_type IN ('refund', 'chargeback')) OR (platform = 'braip' AND event_type IN ('REFUND', 'CHARGEBACK'))
       ), 0) AS DECIMAL(20,2)) AS refunds_value
FROM newest
GROUP BY platform, transaction_id

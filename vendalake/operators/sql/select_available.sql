-- Wish-list columns present in the canonical table, in wish-list order.
SELECT id, platform, event_type, webhook_id, transaction_id, customer_email, customer_name, customer_document,
       product_name, product_id, amount, currency, payment_method, status, created_at, commission_amount,
       affiliate_email, utm_source, utm_medium, sales_link, attendant_name, attendant_email
FROM sales_events

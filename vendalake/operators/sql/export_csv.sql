-- Rows of the CSV export: all events, newest first, with hour, weekday (Sunday = 0) and category.
SELECT platform, event_type, webhook_id, customer_email, customer_name, customer_document, product_name, product_id,
       transaction_id, amount, currency, payment_method, status, commission_amount, affiliate_email, utm_source,
       utm_medium, sales_link, attendant_name, attendant_email, created_at,
       CAST(hour(created_at) AS INTEGER) AS hour_of_day, CAST(dayofweek(created_at) AS INTEGER) AS day_of_week,
       CASE WHEN event_type IN ('SALE_APPROVED', 'NewSale', 'purchase_approved') THEN 'conversion'
            WHEN event_type IN ('ABANDONED_CART', 'CanceledSale', 'checkout_abandonment') THEN 'abandonment'
            ELSE 'other' END AS event_category
FROM sales_events ORDER BY created_at DESC, id DESC

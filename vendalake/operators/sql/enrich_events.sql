-- Hour, weekday (Sunday = 0) and library category of every event.
SELECT id, CAST(hour(created_at) AS INTEGER) AS hour_of_day, CAST(dayofweek(created_at) AS INTEGER) AS day_of_week,
       CASE WHEN event_type IN ('SALE_APPROVED', 'NewSale', 'purchase_approved') THEN 'conversion'
         WHEN event_type IN ('ABANDONED_CART', 'CanceledSale', 'checkout_abandonment') THEN 'abandonment'
         ELSE 'other' END AS event_category
FROM sales_events

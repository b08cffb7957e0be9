-- Groups of stored rows repeating one notification (NULL equal to NULL).
SELECT min(id) AS first_id, platform, event_type, webhook_id, amount, count(*) AS copies,
       min(created_at) AS first_created, max(created_at) AS last_created,
       CAST(amount * (count(*) - 1) AS DECIMAL(20,2)) AS excess_amount
FROM sales_events
GROUP BY platform, event_type, webhook_id, transaction_id, customer_email, product_name, amount, status
HAVING count(*) >= 2

-- Per customer e-mail: first and last purchase, purchases, spend and platforms.
SELECT customer_email, CAST(min(created_at) AS DATE) AS first_purchase_date, max(created_at) AS last_purchase,
       count(*) AS purchases, CAST(sum(amount) AS DECIMAL(20,2)) AS spend, count(DISTINCT platform) AS platforms
FROM sales_events
WHERE event_type IN ('SALE_APPROVED', 'NewSale', 'purchase_approved') AND amount > 0 AND customer_email IS NOT NULL
GROUP BY customer_email

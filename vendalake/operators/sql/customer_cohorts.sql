-- Customers grouped by the date of their first purchase.
WITH ltv AS (
  SELECT customer_email, CAST(min(created_at) AS DATE) AS first_purchase_date, count(*) AS purchases, sum(amount) AS spend
  FROM sales_events
  WHERE event_type IN ('SALE_APPROVED', 'NewSale', 'purchase_approved') AND amount > 0 AND customer_email IS NOT NULL
  GROUP BY customer_email
)
SELECT first_purchase_date, count(*) AS customers_count, CAST(sum(purchases) AS BIGINT) AS total_purchases,
       CAST(sum(purchases) AS DOUBLE) / count(*) AS avg_purchases_per_customer,
       CAST(sum(spend) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(spend) AS DOUBLE) / count(*) AS avg_ltv
FROM ltv GROUP BY first_purchase_date ORDER BY first_purchase_date

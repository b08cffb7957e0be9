-- One-row overview of the whole table.
SELECT count(*) AS total_events,
       count(DISTINCT platform) AS platforms_count,
       count(DISTINCT customer_email) AS unique_customers,
       count(DISTINCT product_name) AS unique_products,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(20,2)) AS total_revenue,
       coalesce(CAST(sum(amount) FILTER (WHERE amount > 0) AS DOUBLE) / count(amount) FILTER (WHERE amount > 0), 0.0) AS avg_transaction,
       min(created_at) AS first_event, max(created_at) AS last_event
FROM sales_events

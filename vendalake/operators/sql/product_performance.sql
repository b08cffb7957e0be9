-- Top 20 products by positive-amount revenue with conversion and abandonment rates.
WITH agg AS (
  SELECT product_name, count(*) AS total_events,
         count(*) FILTER (WHERE event_type IN ('SALE_APPROVED', 'NewSale', 'purchase_approved')) AS sales,
         count(*) FILTER (WHERE event_type IN ('ABANDONED_CART', 'CanceledSale', 'checkout_abandonment')) AS abandons,
         CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(20,2)) AS revenue,
         coalesce(CAST(sum(amount) FILTER (WHERE amount > 0) AS DOUBLE) / count(amount) FILTER (WHERE amount > 0), 0.0) AS avg_price,
         count(DISTINCT customer_email) AS unique_customers,
         count(DISTINCT platform) AS platforms_used
  FROM sales_events WHERE product_name IS NOT NULL AND product_name <> ''
  GROUP BY product_name
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_name) AS INTEGER) AS rank,
       product_name, total_events, sales, abandons, revenue, avg_price, unique_customers, platforms_used,
       round_even(100.0 * sales / total_events, 2) AS conversion_rate,
       round_even(100.0 * abandons / total_events, 2) AS abandon_rate
FROM agg ORDER BY revenue DESC, product_name LIMIT 20

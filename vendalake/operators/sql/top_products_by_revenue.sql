-- Top 100 platform-product pairs by revenue.
WITH span AS (
  SELECT CAST(min(created_at) AS DATE) AS first_day, CAST(max(created_at) AS DATE) AS last_day FROM sales_events
), scoped AS (
  SELECT e.* FROM sales_events e, span
  WHERE e.created_at >= CAST(span.first_day AS TIMESTAMP)
),
agg AS (
  SELECT platform, product_name, count(*) AS sales_count,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS total_revenue,
         CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_price,
         count(DISTINCT customer_email) AS unique_customers
  FROM scoped WHERE product_name IS NOT NULL AND product_name <> ''
  GROUP BY platform, product_name
)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, platform, product_name) AS INTEGER) AS rank, *
FROM agg ORDER BY total_revenue DESC, platform, product_name LIMIT 100

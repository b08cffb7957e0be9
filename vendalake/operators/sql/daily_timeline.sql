-- Events, revenue and distinct customers per day and platform.
WITH span AS (
  SELECT CAST(min(created_at) AS DATE) AS first_day, CAST(max(created_at) AS DATE) AS last_day FROM sales_events
), scoped AS (
  SELECT e.* FROM sales_events e, span
  WHERE e.created_at >= CAST(span.first_day AS TIMESTAMP)
)
SELECT CAST(created_at AS DATE) AS date, platform, count(*) AS events,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS revenue, count(DISTINCT customer_email) AS unique_customers
FROM scoped GROUP BY 1, 2 ORDER BY 1 DESC, 2

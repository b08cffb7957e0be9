-- Per-platform statistics over a window reaching the first stored day.
WITH span AS (
  SELECT CAST(min(created_at) AS DATE) AS first_day, CAST(max(created_at) AS DATE) AS last_day FROM sales_events
), scoped AS (
  SELECT e.* FROM sales_events e, span
  WHERE e.created_at >= CAST(span.first_day AS TIMESTAMP)
)
SELECT platform, count(*) AS total_events, count(DISTINCT customer_email) AS unique_customers,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount,
       count(*) FILTER (WHERE lower(status) LIKE '%paid%' OR lower(status) LIKE '%aprovado%' OR lower(status) LIKE '%completed%') AS paid_events,
       count(*) FILTER (WHERE lower(status) LIKE '%pending%' OR lower(status) LIKE '%pendente%') AS pending_events,
       count(*) FILTER (WHERE lower(status) LIKE '%cancelled%' OR lower(status) LIKE '%cancelado%' OR lower(status) LIKE '%failed%') AS cancelled_events,
       min(created_at) AS first_event, max(created_at) AS last_event
FROM scoped GROUP BY platform ORDER BY total_revenue DESC, platform

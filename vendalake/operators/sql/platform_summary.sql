-- Per-platform summary of the whole-table extract.
WITH span AS (
  SELECT CAST(min(created_at) AS DATE) AS first_day, CAST(max(created_at) AS DATE) AS last_day FROM sales_events
), scoped AS (
  SELECT e.* FROM sales_events e, span
  WHERE e.created_at >= CAST(span.first_day AS TIMESTAMP)
)
SELECT platform, count(*) AS rows, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS amount_sum,
       round_even(CAST(sum(amount) AS DOUBLE) / count(amount), 2) AS amount_mean, count(amount) AS amount_count
FROM scoped GROUP BY platform

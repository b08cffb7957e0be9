-- Rows of each statistics result over the whole table; the timeline is omitted above 90 days.
WITH span AS (
  SELECT CAST(min(created_at) AS DATE) AS first_day, CAST(max(created_at) AS DATE) AS last_day FROM sales_events
),
days AS (SELECT date_diff('day', first_day, last_day) + 1 AS n FROM span),
ps AS (SELECT count(DISTINCT platform) AS n FROM sales_events),
tp AS (SELECT count(*) AS n FROM (SELECT DISTINCT platform, product_name FROM sales_events WHERE product_name <> '')),
pm AS (SELECT count(*) AS n FROM (SELECT DISTINCT platform, payment_method FROM sales_events WHERE payment_method <> '')),
dt AS (SELECT count(*) AS n FROM (SELECT DISTINCT CAST(created_at AS DATE), platform FROM sales_events)),
ta AS (SELECT count(*) AS n FROM (SELECT DISTINCT platform, affiliate_email FROM sales_events WHERE affiliate_email <> ''))
SELECT * FROM (
  SELECT 'platform_stats' AS result, n AS row_count FROM ps
  UNION ALL SELECT 'top_products_by_revenue', least(n, 100) FROM tp
  UNION ALL SELECT 'payment_method_stats', n FROM pm
  UNION ALL SELECT 'daily_timeline', dt.n FROM dt, days WHERE days.n <= 90
  UNION ALL SELECT 'top_affiliates', least(n, 50) FROM ta
) WHERE row_count > 0

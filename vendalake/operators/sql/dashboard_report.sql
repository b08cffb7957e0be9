-- The dashboard as labelled rows over the range spanning every stored day.
WITH span AS (
  SELECT CAST(min(created_at) AS DATE) AS first_day, CAST(max(created_at) AS DATE) AS last_day FROM sales_events
),
scoped AS (SELECT e.*, CASE
    WHEN (platform = 'kirvano' AND event_type IN ('SALE_APPROVED', 'SUBSCRIPTION_RENEWED'))
      OR (platform = 'hubla' AND event_type = 'NewSale')
      OR (platform = 'cakto' AND event_type IN ('purchase_approved', 'subscription_renewed'))
      OR (platform = 'braip' AND event_type = 'SALE_COMPLETE') THEN 'sale'
    WHEN (platform = 'kirvano' AND event_type = 'ABANDONED_CART')
      OR (platform = 'hubla' AND event_type = 'CanceledSale')
      OR (platform = 'cakto' AND event_type = 'checkout_abandonment') THEN 'abandon'
    WHEN (platform = 'kirvano' AND event_type = 'SALE_REFUNDED')
      OR (platform = 'hubla' AND event_type = 'refund_request.accepted')
      OR (platform = 'cakto' AND event_type IN ('refund', 'chargeback'))
      OR (platform = 'braip' AND event_type IN ('REFUND', 'CHARGEBACK')) THEN 'refund'
    ELSE 'other' END AS cls FROM sales_events e),
kpis AS (
  SELECT CAST(coalesce(sum(amount) FILTER (WHERE cls = 'sale'), 0) AS DECIMAL(20,2)) AS sales_value,
         CAST(coalesce(sum(amount) FILTER (WHERE cls = 'abandon'), 0) AS DECIMAL(20,2)) AS abandoned_value,
         CAST(coalesce(sum(amount) FILTER (WHERE cls = 'refund'), 0) AS DECIMAL(20,2)) AS refunds_value,
         count(*) FILTER (WHERE cls = 'sale') AS total_sales
  FROM scoped
),
daily AS (SELECT CAST(created_at AS DATE) AS date, sum(amount) AS v FROM scoped WHERE cls = 'sale' GROUP BY 1),
spine AS (
  SELECT CAST(d AS DATE) AS date
  FROM span, range(CAST(span.first_day AS TIMESTAMP), CAST(span.last_day + INTERVAL 1 DAY AS TIMESTAMP), INTERVAL 1 DAY) t(d)
),
trend AS (
  SELECT spine.date, CAST(coalesce(daily.v, 0) AS DECIMAL(20,2)) AS daily_profit
  FROM spine LEFT JOIN daily USING (date)
),
perf AS (
  SELECT platform, count(*) FILTER (WHERE cls = 'sale') AS sales_count,
         CAST(coalesce(sum(amount) FILTER (WHERE cls = 'sale'), 0) AS DECIMAL(20,2)) AS profit,
         count(*) FILTER (WHERE cls = 'abandon') AS abandoned_count
  FROM scoped GROUP BY platform
),
perf_ranked AS (
  SELECT *, CASE WHEN sales_count > 0 THEN CAST(profit AS DOUBLE) / sales_count ELSE 0.0 END AS ticket,
         row_number() OVER (ORDER BY profit DESC, platform) AS pos
  FROM perf
),
refunds AS (
  SELECT platform, count(*) AS refund_count, row_number() OVER (ORDER BY count(*) DESC, platform) AS pos
  FROM scoped WHERE cls = 'refund' GROUP BY platform
),
tops AS (
  SELECT section, product_name, count, rank FROM (
    SELECT CASE cls WHEN 'sale' THEN 'top_selling' ELSE 'top_abandoned' END AS section, product_name, count(*) AS count,
           row_number() OVER (PARTITION BY cls ORDER BY count(*) DESC, product_name) AS rank
    FROM scoped WHERE cls IN ('sale', 'abandon') AND product_name IS NOT NULL AND product_name <> ''
    GROUP BY cls, product_name
  ) WHERE rank <= 5
)
SELECT 'kpis' AS section, 0 AS position, 'total' AS label, m AS metric, v AS value, d AS display FROM (
  SELECT 'sales_value' AS m, CAST(sales_value AS DOUBLE) AS v, 'R$ ' || format('{:,.2f}', sales_value) AS d FROM kpis
  UNION ALL SELECT 'abandoned_value', CAST(abandoned_value AS DOUBLE), 'R$ ' || format('{:,.2f}', abandoned_value) FROM kpis
  UNION ALL SELECT 'refunds_value', CAST(refunds_value AS DOUBLE), 'R$ ' || format('{:,.2f}', refunds_value) FROM kpis
  UNION ALL SELECT 'total_sales', CAST(total_sales AS DOUBLE), format('{:,}', total_sales) FROM kpis
)
UNION ALL
SELECT 'trend', CAST(date_diff('day', span.first_day, trend.date) AS INTEGER), strftime(trend.date, '%d/%m'), 'daily_profit',
       CAST(daily_profit AS DOUBLE), 'R$ ' || format('{:,.2f}', daily_profit)
FROM trend, span
UNION ALL
SELECT 'platforms', CAST(pos AS INTEGER), upper(platform), 'sales_count', CAST(sales_count AS DOUBLE), format('{:,}', sales_count) FROM perf_ranked
UNION ALL
SELECT 'platforms', CAST(pos AS INTEGER), upper(platform), 'profit', CAST(profit AS DOUBLE), 'R$ ' || format('{:,.2f}', profit) FROM perf_ranked
UNION ALL
SELECT 'platforms', CAST(pos AS INTEGER), upper(platform), 'abandoned_count', CAST(abandoned_count AS DOUBLE), format('{:,}', abandoned_count) FROM perf_ranked
UNION ALL
SELECT 'platforms', CAST(pos AS INTEGER), upper(platform), 'ticket', ticket, 'R$ ' || format('{:,.2f}', ticket) FROM perf_ranked
UNION ALL
SELECT 'refunds', CAST(pos AS INTEGER), upper(platform), 'refund_count', CAST(refund_count AS DOUBLE), format('{:,}', refund_count) FROM refunds
UNION ALL
SELECT section, CAST(rank AS INTEGER), product_name, 'count', CAST(count AS DOUBLE), format('{:,}', count) FROM tops

-- Days in the last 90 whose conversion revenue or count is more than two sample deviations off.
WITH span AS (SELECT CAST(max(created_at) AS DATE) + INTERVAL 1 DAY AS as_of FROM sales_events),
daily AS (
  SELECT CAST(created_at AS DATE) AS date, count(*) AS sales_count, CAST(sum(amount) AS DECIMAL(20,2)) AS daily_revenue
  FROM sales_events, span
  WHERE created_at >= CAST(CAST(span.as_of AS DATE) - INTERVAL 90 DAY AS TIMESTAMP)
    AND event_type IN ('SALE_APPROVED', 'NewSale', 'purchase_approved') AND amount > 0
  GROUP BY 1
),
stats AS (
  SELECT *, count(*) OVER () AS n,
         abs(CAST(daily_revenue AS DOUBLE) - avg(CAST(daily_revenue AS DOUBLE)) OVER ()) AS rdev,
         stddev_samp(CAST(daily_revenue AS DOUBLE)) OVER () AS rsd,
         abs(CAST(sales_count AS DOUBLE) - avg(CAST(sales_count AS DOUBLE)) OVER ()) AS sdev,
         stddev_samp(CAST(sales_count AS DOUBLE)) OVER () AS ssd
  FROM daily
),
scored AS (
  SELECT *, CASE WHEN rdev = 0 OR rsd = 0 OR rsd IS NULL THEN 0.0 ELSE rdev / rsd END AS rz,
            CASE WHEN sdev = 0 OR ssd = 0 OR ssd IS NULL THEN 0.0 ELSE sdev / ssd END AS sz
  FROM stats
)
SELECT date, sales_count, daily_revenue, round_even(rz, 2) AS revenue_z_score, round_even(sz, 2) AS sales_z_score,
       list_filter([CASE WHEN rz > 2 THEN 'revenue' END, CASE WHEN sz > 2 THEN 'sales' END], lambda x: x IS NOT NULL) AS anomaly_type,
       CASE WHEN rz > 3 OR sz > 3 THEN 'high' ELSE 'medium' END AS severity
FROM scored WHERE n >= 7 AND (rz > 2 OR sz > 2) ORDER BY date

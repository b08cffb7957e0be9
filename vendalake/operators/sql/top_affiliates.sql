-- Top 50 platform-affiliate pairs by commission.
WITH span AS (
  SELECT CAST(min(created_at) AS DATE) AS first_day, CAST(max(created_at) AS DATE) AS last_day FROM sales_events
), scoped AS (
  SELECT e.* FROM sales_events e, span
  WHERE e.created_at >= CAST(span.first_day AS TIMESTAMP)
),
agg AS (
  SELECT platform, affiliate_email, count(*) AS referrals,
         CAST(coalesce(sum(commission_amount), 0) AS DECIMAL(20,2)) AS total_commission,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS generated_revenue,
         CAST(sum(commission_amount) AS DOUBLE) / count(commission_amount) AS avg_commission
  FROM scoped WHERE affiliate_email IS NOT NULL AND affiliate_email <> ''
  GROUP BY platform, affiliate_email
)
SELECT CAST(row_number() OVER (ORDER BY total_commission DESC, platform, affiliate_email) AS INTEGER) AS rank, *
FROM agg ORDER BY total_commission DESC, platform, affiliate_email LIMIT 50

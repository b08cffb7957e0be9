-- Weekly activity profile, 168 rows.
WITH spine AS (SELECT CAST(i // 24 AS INTEGER) AS day_of_week, CAST(i % 24 AS INTEGER) AS hour_of_day FROM range(168) t(i)),
agg AS (
  SELECT CAST(dayofweek(created_at) AS INTEGER) AS day_of_week, CAST(hour(created_at) AS INTEGER) AS hour_of_day,
         count(*) AS events,
         count(*) FILTER (WHERE event_type IN ('SALE_APPROVED', 'NewSale', 'purchase_approved')) AS conversions,
         count(*) FILTER (WHERE event_type IN ('ABANDONED_CART', 'CanceledSale', 'checkout_abandonment')) AS abandonments,
         sum(amount) FILTER (WHERE event_type IN ('SALE_APPROVED', 'NewSale', 'purchase_approved')) AS rev
  FROM sales_events GROUP BY 1, 2
)
SELECT s.day_of_week, s.hour_of_day, coalesce(events, 0) AS events, coalesce(conversions, 0) AS conversions,
       coalesce(abandonments, 0) AS abandonments, CAST(coalesce(rev, 0) AS DECIMAL(20,2)) AS conversion_revenue
FROM spine s LEFT JOIN agg USING (day_of_week, hour_of_day) ORDER BY 1, 2

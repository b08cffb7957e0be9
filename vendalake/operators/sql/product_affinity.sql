-- Pairs of products bought by the same customers, with their lift.
WITH bought AS (
  SELECT DISTINCT customer_email, product_name
  FROM sales_events
  WHERE customer_email <> '' AND product_name <> ''
    AND ((platform = 'kirvano' AND event_type IN ('SALE_APPROVED', 'SUBSCRIPTION_RENEWED')) OR (platform = 'hubla' AND event_type = 'NewSale')
      OR (platform = 'cakto' AND event_type IN ('purchase_approved', 'subscription_renewed')) OR (platform = 'braip' AND event_type = 'SALE_COMPLETE'))
), buyers AS (SELECT product_name, count(*) AS n FROM bought GROUP BY product_name)
SELECT a.product_name AS product_a, b.product_name AS product_b, any_value(x.n) AS buyers_a, any_value(y.n) AS buyers_b, count(*) AS buyers_both,
       count(*) * (SELECT count(DISTINCT customer_email) FROM bought) / (any_value(x.n) * any_value(y.n)) AS lift
FROM bought a JOIN bought b ON a.customer_email = b.customer_email AND a.product_name < b.product_name
JOIN buyers x ON x.product_name = a.product_name JOIN buyers y ON y.product_name = b.product_name
GROUP BY ALL

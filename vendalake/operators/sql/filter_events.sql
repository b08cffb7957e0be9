-- No filter given: every stored row.
SELECT * FROM sales_events

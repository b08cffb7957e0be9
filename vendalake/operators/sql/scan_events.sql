-- The stored event table, all 23 columns unchanged.
SELECT * FROM sales_events

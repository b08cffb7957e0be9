-- One-row status of the event table (22 exportable columns in the canonical table).
SELECT count(*) AS total_webhooks, count(DISTINCT platform) AS platforms,
       min(created_at) AS oldest_record, max(created_at) AS newest_record, CAST(22 AS INTEGER) AS available_columns
FROM sales_events

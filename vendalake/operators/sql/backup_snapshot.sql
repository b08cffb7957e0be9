-- One snapshot of every row, stamped with the midnight after the last event, in an empty folder.
SELECT 'webhooks_backup_' || strftime(CAST(max(created_at) AS DATE) + INTERVAL 1 DAY, '%Y%m%d_%H%M%S') AS snapshot,
       count(*) AS rows, CAST(0 AS BIGINT) AS deleted, CAST(1 AS BIGINT) AS kept
FROM sales_events

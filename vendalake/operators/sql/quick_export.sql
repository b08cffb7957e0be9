-- Datasets of the newest 1000 events per platform, plus the summary when there are 2 to 10 platforms.
WITH newest AS (SELECT platform FROM sales_events ORDER BY created_at DESC, id DESC LIMIT 1000),
c AS (SELECT platform AS dataset, count(*) AS row_count FROM newest GROUP BY platform)
SELECT dataset, row_count FROM c
UNION ALL
SELECT 'summary', count(*) FROM c HAVING count(*) BETWEEN 2 AND 10

-- Datasets of the whole-window export per platform, plus the summary when there are 2 to 10 platforms.
WITH c AS (SELECT platform AS dataset, count(*) AS row_count FROM sales_events GROUP BY platform)
SELECT dataset, row_count FROM c
UNION ALL
SELECT 'summary', count(*) FROM c HAVING count(*) BETWEEN 2 AND 10

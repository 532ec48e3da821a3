labelled AS (
    SELECT d.Category, CAST(date_trunc('month', l.RunDate) AS DATE) AS month, l.ActualQuantity, l.ScrapQuantity
    FROM run_lineage l LEFT JOIN products d ON l.ProductID = d.ProductID
    WHERE l.RunDate IS NOT NULL
)
SELECT 'category_month' AS level, Category, month,
       CAST(SUM(ActualQuantity) AS BIGINT) AS total_actual_qty, CAST(SUM(ScrapQuantity) AS BIGINT) AS total_scrap_qty
FROM labelled GROUP BY Category, month
UNION ALL
SELECT 'category', Category, NULL, CAST(SUM(ActualQuantity) AS BIGINT), CAST(SUM(ScrapQuantity) AS BIGINT)
FROM labelled GROUP BY Category
UNION ALL
SELECT 'total', NULL, NULL, CAST(SUM(ActualQuantity) AS BIGINT), CAST(SUM(ScrapQuantity) AS BIGINT)
FROM labelled

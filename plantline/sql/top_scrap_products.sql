per_product AS (
    SELECT ProductID, CAST(SUM(ScrapQuantity) AS BIGINT) AS total_scrap_qty,
           CAST(SUM(ActualQuantity) AS BIGINT) AS total_actual_qty
    FROM run_lineage WHERE ProductID IS NOT NULL
    GROUP BY ProductID
)
SELECT CAST(row_number() OVER (ORDER BY total_scrap_qty DESC, ProductID ASC) AS INTEGER) AS rank,
       ProductID, total_scrap_qty, total_actual_qty,
       CASE WHEN total_actual_qty = 0 THEN 0.0 ELSE total_scrap_qty / total_actual_qty END AS scrap_rate
FROM per_product
ORDER BY total_scrap_qty DESC, ProductID ASC
LIMIT 10

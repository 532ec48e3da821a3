perf AS (
    SELECT PlantID, CAST(date_trunc('month', RunDate) AS DATE) AS month,
           COUNT(*) AS runs,
           CAST(SUM(ActualQuantity) AS BIGINT) AS total_actual_qty,
           CAST(SUM(ScrapQuantity) AS BIGINT) AS total_scrap_qty
    FROM run_lineage WHERE RunDate IS NOT NULL
    GROUP BY ALL
)
SELECT PlantID, month, runs, total_actual_qty, total_scrap_qty,
       CASE WHEN total_actual_qty = 0 THEN 0.0 ELSE total_scrap_qty / total_actual_qty END AS scrap_rate
FROM perf

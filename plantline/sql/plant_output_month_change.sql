perf AS (
    SELECT PlantID, CAST(date_trunc('month', RunDate) AS DATE) AS month,
           CAST(SUM(ActualQuantity) AS BIGINT) AS total_actual_qty
    FROM run_lineage WHERE RunDate IS NOT NULL AND PlantID IS NOT NULL
    GROUP BY ALL
)
SELECT c.PlantID, c.month, c.total_actual_qty, p.total_actual_qty AS prev_actual_qty,
       c.total_actual_qty - p.total_actual_qty AS change_qty
FROM perf c LEFT JOIN perf p
  ON p.PlantID = c.PlantID AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)

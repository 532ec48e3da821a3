orders AS (SELECT DISTINCT * FROM wo_clean),
open_days AS (
    SELECT PlantID, CAST(UNNEST(generate_series(PlannedStartDate, PlannedEndDate, INTERVAL 1 DAY)) AS DATE) AS date, PlannedQuantity
    FROM orders
)
SELECT PlantID, date, COUNT(*) AS open_orders, CAST(SUM(PlannedQuantity) AS BIGINT) AS open_qty FROM open_days GROUP BY ALL

agg AS (
    SELECT PlantID, CAST(dayofweek(RunDate) + 1 AS INTEGER) AS weekday_num,
           COUNT(DISTINCT RunDate) AS days,
           CAST(SUM(ActualQuantity) AS BIGINT) AS total_actual_qty
    FROM run_lineage WHERE PlantID IS NOT NULL AND RunDate IS NOT NULL
    GROUP BY ALL
)
SELECT PlantID, weekday_num, days, total_actual_qty, CAST(total_actual_qty AS DOUBLE) / days AS avg_daily_actual
FROM agg

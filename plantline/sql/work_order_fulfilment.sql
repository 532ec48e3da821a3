orders AS (SELECT DISTINCT WorkOrderID, PlannedQuantity FROM wo_clean),
totals AS (
    SELECT WorkOrderID, COUNT(*) AS runs, SUM(ActualQuantity) AS a, SUM(ScrapQuantity) AS s
    FROM runs_clean GROUP BY WorkOrderID
)
SELECT o.WorkOrderID, o.PlannedQuantity AS planned_qty,
       CAST(coalesce(t.runs, 0) AS BIGINT) AS runs,
       CAST(coalesce(t.a, 0) AS BIGINT) AS actual_qty,
       CAST(coalesce(t.s, 0) AS BIGINT) AS scrap_qty,
       CAST(coalesce(t.a, 0) - coalesce(t.s, 0) AS BIGINT) AS good_qty,
       CAST(coalesce(t.a, 0) - coalesce(t.s, 0) AS DOUBLE) / o.PlannedQuantity AS fulfilment
FROM orders o LEFT JOIN totals t ON o.WorkOrderID = t.WorkOrderID
